"""Brute-force reference implementations of queries on the stored core and derived tables."""

from tests.brute_force import basics as b


def table_stats(tables):
    return [
        (f"{name.upper()} TABLE", len(tables[f"studies_{name}"]))
        for name in b.COMPONENT_COLUMNS
    ]


def combine_state(tables):
    core, derived = (
        b.group_by(tables[f"studies_{name}"], "nct_id") for name in b.COMPONENT_COLUMNS
    )
    for key in core.keys() | derived.keys():
        left = [row["core_study_record"] for row in core.get(key, [])]
        right = [row["derived_section_norm_json"] for row in derived.get(key, [])]
        if key is not None and left and right:
            pairs = [
                (core_json, derived_json)
                for core_json in left
                for derived_json in right
            ]
        else:
            pairs = [(core_json, None) for core_json in left] + [
                (None, derived_json) for derived_json in right
            ]
        yield from ((key, *pair, *map(b.md5, pair)) for pair in pairs)


def state_integrity_audit(tables):
    groups = {
        name: b.group_by(tables[f"studies_{name}"], "nct_id")
        for name in b.COMPONENT_COLUMNS
    }
    for name, other_name in (("core", "derived"), ("derived", "core")):
        for key, rows in groups[name].items():
            documents = [b.parse(row[b.COMPONENT_COLUMNS[name]]) for row in rows]
            embedded_keys = {
                b.get_text(doc, b.KEY_PATH) for doc in documents if doc is not None
            }
            violations = {
                "repeated_id": len(rows) > 1,
                "orphan": key not in groups[other_name],
                "unreadable": None in documents,
                "key_mismatch": name == "core" and embedded_keys - {key},
            }
            for violation, detected in (
                {"null_id": True} if key is None else violations
            ).items():
                if detected:
                    yield name, key, violation, len(rows)


def browse_terms(tables):
    for key, text in b.stored(tables, "derived").items():
        for path in b.ARRAY_PATHS:
            for position, term in enumerate(
                b.get_list(b.parse(text), f"derivedSection.{path}"), 1
            ):
                label = b.get_text(term, "term")
                label = b.get_text(term, "name") if label is None else label
                yield key, path, position, b.get_text(
                    term, b.get_code_field(path)
                ), label


def reassemble_documents(tables):
    derived = b.stored(tables, "derived")
    for key, text in b.stored(tables, "core").items():
        document = b.parse(text)
        section = b.get_path(b.parse(derived.get(key)), "derivedSection")
        if document is None:
            continue
        if isinstance(section, dict):
            version_patch = {"miscInfoModule": {"versionHolder": "2026-02-27"}}
            document["derivedSection"] = b.apply_merge_patch(section, version_patch)
        yield key, b.canonical(document), isinstance(section, dict)


def renormalize_state(tables):
    for name in b.COMPONENT_COLUMNS:
        for key, text in b.stored(tables, name).items():
            if b.component(text, name) not in (None, text):
                yield name, key, b.component(text, name)


def compact_stored_tables(tables):
    for name, column in b.COMPONENT_COLUMNS.items():
        rows = [(row["nct_id"], row[column]) for row in tables[f"studies_{name}"]]
        rows.sort(key=lambda row: [(value is None, value or "") for value in row])
        for position, (key, text) in enumerate(rows, 1):
            yield name, position, key, b.md5(text)
