"""Reference implementations of the individual sync steps."""

from collections import Counter

from tests.brute_force import basics as b
from tests.brute_force import change_sets, documents, sync


def extract_key(tables):
    texts = [row["study_record"] for row in tables["study_snapshot"]]
    return [(b.get_text(b.parse(text), b.KEY_PATH), text) for text in texts]


def strip_volatile(tables):
    for key, document in documents.parse_snapshot_documents(tables):
        yield key, b.canonical(b.without(document, b.STAMP_PATH))


def distinct_versions(tables):
    return {
        (stamp,)
        for _, stamp, _ in documents.version_metadata(tables)
        if stamp is not None
    }


def state_bootstrap(tables):
    insert_count = len(b.listed(tables))
    return [
        (f"{label} UPSERTS", insert_count) for label in ("CORE", "DERIVED", "TOTAL")
    ] + [("DELETIONS", 0)]


def state_scan(tables):
    for component, column in b.COMPONENT_COLUMNS.items():
        for row in tables[f"studies_{component}"]:
            yield component, row["nct_id"], row[column], b.md5(row[column])


def detect_upserts(tables):
    change_flags = sync.detect_component_changes(tables)
    for key, operation, columns, *payloads in sync.diff_snapshot(tables):
        if operation != "DELETE":
            yield key, *payloads, operation, *change_flags[key], columns


def detect_deletions(tables):
    return [row[:3] for row in sync.diff_snapshot(tables) if row[1] == "DELETE"]


def quarantined_rows(tables):
    sources = {"snapshot": ("study_snapshot", "study_record")}
    sources |= {
        f"studies_{n}": (f"studies_{n}", column)
        for n, column in b.COMPONENT_COLUMNS.items()
    }
    for source, (table, column) in sources.items():
        row_counts = Counter((row["nct_id"], row[column]) for row in tables[table])
        row_counts -= Counter(b.max_text_by_id(tables[table], column).items())
        for (key, text), count in row_counts.items():
            yield source, key, text, "null_id" if key is None else "repeated_id", count


def route_upserts(tables):
    for component, column in b.COMPONENT_COLUMNS.items():
        for row in change_sets.get_component_upserts(tables, component):
            columns = ",".join(filter(None, row["columns_to_update"]))
            yield component, row["nct_id"], row[column], row["operation_type"], columns


def pick_version(tables):
    envelope = change_sets.min_envelope(tables["pending_upserts"])
    return [(b.stamp(envelope), envelope)]


def merge_core(tables):
    return change_sets.applied(tables, "core").items()


def merge_derived(tables):
    return change_sets.applied(tables, "derived").items()


def commit_provenance(tables):
    for component, (_, _, _, has_changes, *metadata) in zip(
        b.COMPONENT_COLUMNS, change_sets.pending_table_writes(tables)
    ):
        if has_changes:
            yield component, 2, *metadata
