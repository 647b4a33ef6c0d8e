"""Brute-force reference implementations for diffing and syncing the snapshot with stored tables."""

from collections import Counter, defaultdict

from tests.brute_force import basics as b


def detect_component_changes(tables):
    """Map each snapshot id to whether its core and derived components differ from stored state."""
    state = {name: b.stored(tables, name) for name in b.COMPONENT_COLUMNS}
    return {
        key: tuple(
            state[name].get(key) != b.component(text, name)
            for name in b.COMPONENT_COLUMNS
        )
        for key, text in b.listed(tables).items()
    }


def iter_document_pairs(tables, component):
    stored = b.stored(tables, component)
    for key, text in b.listed(tables).items():
        if (stored_document := b.parse(stored.get(key))) is not None:
            yield key, stored_document, b.parse(text)


def diff_snapshot(tables):
    snapshot = b.listed(tables)
    core = b.stored(tables, "core")
    derived = b.stored(tables, "derived")

    def format_changed_columns(flags):
        return ",".join(
            column for column, flag in zip(b.COMPONENT_COLUMNS.values(), flags) if flag
        )

    for key, flags in detect_component_changes(tables).items():
        if any(flags):
            operation = "UPDATE" if key in core or key in derived else "INSERT"
            payloads = (*b.components(snapshot[key]), b.build_envelope(snapshot[key]))
            yield key, operation, format_changed_columns(flags), *payloads
    for key in (core.keys() | derived.keys()) - snapshot.keys():
        yield key, "DELETE", format_changed_columns(
            (key in core, key in derived)
        ), None, None, None


def sync_snapshot(tables):
    changes = detect_component_changes(tables)
    return [
        (key, *b.components(text), *changes[key])
        for key, text in b.listed(tables).items()
    ]


def resume_sync_after_stop(tables):
    snapshot = b.listed(tables)
    state = {name: b.stored(tables, name) for name in b.COMPONENT_COLUMNS}
    target = {
        n: {key: b.component(text, n) for key, text in snapshot.items()}
        for n in b.COMPONENT_COLUMNS
    }
    for run in (1, 2, 3):
        n_deletes = len(
            (state["core"].keys() | state["derived"].keys()) - snapshot.keys()
        )
        for name in b.COMPONENT_COLUMNS:
            n_upserts = sum(
                state[name].get(key) != text for key, text in target[name].items()
            )
            written = bool(n_upserts or n_deletes) and (run, name) != (1, "derived")
            if written:
                state[name] = target[name]
            yield run, name, n_upserts, n_deletes, written, len(state[name])


def field_level_diff(tables):
    for key, old, new in iter_document_pairs(tables, "core"):
        for path, before, after in b.diff_leaves(old, b.without(new, "derivedSection")):
            change_type = (
                "ADDED" if before is None else "REMOVED" if after is None else "CHANGED"
            )
            yield key, path, change_type, before, after


def merge_patch_changeset(tables):
    def build_merge_patch(old, new):
        patch = {name: None for name in old if name not in new}
        for name, value in new.items():
            if b.canonical(old.get(name, b.ABSENT)) != b.canonical(value):
                both_objects = isinstance(value, dict) and isinstance(
                    old.get(name), dict
                )
                patch[name] = (
                    build_merge_patch(old[name], value) if both_objects else value
                )
        return patch

    for key, old, document in iter_document_pairs(tables, "core"):
        new = b.without(document, "derivedSection")
        if b.canonical(old) != b.canonical(new):
            patch = build_merge_patch(old, new)
            is_lossless = b.canonical(b.apply_merge_patch(old, patch)) == b.canonical(
                new
            )
            yield key, b.canonical(patch), is_lossless


def browse_term_changes(tables):
    transition_counts = defaultdict(Counter)
    for _, old, new in iter_document_pairs(tables, "derived"):
        for path in b.ARRAY_PATHS:
            before = b.codes(old, path)
            after = b.codes(new, path)
            for code in before | after:
                transition_counts[path, code][code in before, code in after] += 1
    for term, counts in transition_counts.items():
        if counts[False, True] or counts[True, False]:
            yield *term, counts[False, True], counts[True, False], counts[True, True]


def rekeyed_study_matches(tables):
    def iter_unmatched_leaf_sets(studies, other_studies):
        for key in studies.keys() - other_studies.keys():
            if (document := b.parse(studies[key])) is not None:
                leaves = b.leaves(b.without(document, "derivedSection"))
                paths = (
                    path
                    for path in leaves
                    if not f"{path}.".startswith(f"{b.KEY_PATH}.")
                )
                yield key, {(path, b.canonical(leaves[path])) for path in paths}

    core = b.stored(tables, "core")
    snapshot = b.listed(tables)
    inserted_studies = list(iter_unmatched_leaf_sets(snapshot, core))
    for old_id, old in iter_unmatched_leaf_sets(core, snapshot):
        for new_id, new in inserted_studies:
            if old and 5 * len(old & new) >= 3 * len(old | new):
                yield old_id, new_id, len(old & new) / len(old | new)
