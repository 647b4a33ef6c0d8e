"""Reference implementations of the queries over the pending change set."""

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

from tests.brute_force import basics as b


def get_component_upserts(tables, component):
    return [row for row in tables["pending_upserts"] if b.names(row, component)]


def applied(tables, component):
    deleted_keys = {row["nct_id"] for row in tables["pending_deletions"]}
    state = b.stored(tables, component) | b.max_text_by_id(
        get_component_upserts(tables, component), b.COMPONENT_COLUMNS[component]
    )
    return {key: payload for key, payload in state.items() if key not in deleted_keys}


def change_counts(tables):
    return [
        ("CORE UPSERTS", len(get_component_upserts(tables, "core"))),
        ("DERIVED UPSERTS", len(get_component_upserts(tables, "derived"))),
        ("DELETIONS", len(tables["pending_deletions"])),
        ("TOTAL UPSERTS", len(tables["pending_upserts"])),
    ]


def change_patterns(tables):
    upserts = tables["pending_upserts"]
    counts = Counter(
        b.classify_change_pattern(b.names(row, "core"), b.names(row, "derived"))
        for row in upserts
    )
    for pattern, count in counts.items():
        percentage = (Decimal(100 * count) / len(upserts)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        yield pattern, count, float(percentage), 1 + sum(
            other > count for other in counts.values()
        )


def change_feed(tables):
    for component, column in b.COMPONENT_COLUMNS.items():
        for row in get_component_upserts(tables, component):
            yield component, row["nct_id"], "UPSERT", row["operation_type"], row[column]
        for row in tables["pending_deletions"]:
            yield component, row["nct_id"], "DELETE", row["operation_type"], None


def apply_summary(tables):
    for component in b.COMPONENT_COLUMNS:
        label = f"{component.upper()} TABLE CHANGES"
        for operation, rows in b.group_by(
            get_component_upserts(tables, component), "operation_type"
        ).items():
            yield label, operation, len(rows)
        yield label, "DELETIONS", len(tables["pending_deletions"])


def min_envelope(rows):
    return min(
        (row["version_holder_json"] for row in rows),
        key=lambda text: (b.stamp(text) is None, b.stamp(text) or "", text),
        default=None,
    )


def pending_table_writes(tables):
    envelope = min_envelope(tables["pending_versions"])
    for component in b.COMPONENT_COLUMNS:
        counts = (
            len(get_component_upserts(tables, component)),
            len(tables["pending_deletions"]),
        )
        metadata = (
            (b.stamp(envelope), envelope, f'["studies_{component}"]')
            if any(counts)
            else [None] * 3
        )
        yield f"studies_{component}", *counts, any(counts), *metadata


def changeset_dry_run(tables):
    existing_keys = b.stored(tables, "core").keys() | b.stored(tables, "derived").keys()
    deletions = b.group_by(tables["pending_deletions"], "nct_id")
    for component, column in b.COMPONENT_COLUMNS.items():
        state, upserts = b.stored(tables, component), b.group_by(
            get_component_upserts(tables, component), "nct_id"
        )
        payloads = b.max_text_by_id(get_component_upserts(tables, component), column)
        for key in (upserts.keys() | deletions.keys()) - {None}:
            if key in deletions:
                effect = "deleted" if key in state else "absent"
            elif key not in state:
                effect = "inserted"
            else:
                effect = "unchanged" if state[key] == payloads[key] else "replaced"
            operations = [row["operation_type"] for row in upserts.get(key, [])]
            is_stale = ("INSERT" if key in existing_keys else "UPDATE") in operations
            yield component, key, len(operations) + len(
                deletions.get(key, [])
            ), effect, is_stale


def apply_changeset(tables):
    return [
        (component, *row)
        for component in b.COMPONENT_COLUMNS
        for row in applied(tables, component).items()
    ]


def rollback_changeset(tables):
    for component in b.COMPONENT_COLUMNS:
        before = b.stored(tables, component)
        after = applied(tables, component)
        for key in after.keys() - before.keys():
            yield component, key, "DELETE", None
        for key, payload in before.items():
            if after.get(key, b.ABSENT) != payload:
                yield component, key, "UPSERT", payload


def refresh_term_counts(tables):
    def count_terms(state):
        code_sets = (
            b.codes(b.parse(payload), "conditionBrowseModule.meshes")
            for payload in state.values()
        )
        return Counter(code for codes in code_sets for code in codes)

    before = count_terms(b.stored(tables, "derived"))
    after = count_terms(applied(tables, "derived"))
    return [(code, before[code], after[code]) for code in before | after]
