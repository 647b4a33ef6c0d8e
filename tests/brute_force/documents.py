"""Reference implementations of the queries over a single download's files and documents."""

import re
from collections import Counter

from tests.brute_force import basics as b

PATHS = [
    "hasResults",
    "derivedSection.miscInfoModule",
    "derivedSection.conditionBrowseModule.meshes",
    "protocolSection.identificationModule.briefTitle",
    "protocolSection.statusModule.whyStopped",
    "protocolSection.designModule.enrollmentInfo.count",
    "protocolSection.designModule.phases",
]
PATCH = """{"resultsSection": null, "hasResults": false,
    "protocolSection": {"contactsLocationsModule": null,
        "identificationModule": {"orgStudyIdInfo": null},
        "conditionsModule": {"keywords": ["withheld"]}},
    "derivedSection": {"miscInfoModule": {"versionHolder": null, "redacted": true}}}"""


def parse_file_layout(content):
    """Return a file's detected layout and the JSON text of each of its records."""
    if b.parse(content) is not None:
        return "document", [content.strip(b.JSON_WHITESPACE)]
    lines = [line.strip(b.JSON_WHITESPACE) for line in content.split("\n")]
    lines = [line for line in lines if line]
    if any(b.parse(line) is None for line in lines):
        return "malformed", []
    return ("lines" if lines else "empty"), lines


def is_selected(path):
    *folders, filename = path.split("/")
    return (
        len(folders) == 1
        and bool(re.match("NCT[0-9]{4}", filename))
        and filename.endswith(".json")
    )


def iter_json_records(files):
    """Yield (file path, record number, key, text) for each record in the valid ``.json`` files."""
    for row in files:
        if row["file_path"].endswith(".json"):
            for record_number, text in enumerate(
                parse_file_layout(row["content"])[1], 1
            ):
                yield row["file_path"], record_number, b.get_text(
                    b.parse(text), b.KEY_PATH
                ), text


def parse_snapshot_documents(tables):
    return [
        (row["nct_id"], b.parse(row["study_record"]))
        for row in tables["study_snapshot"]
    ]


def iter_multi_element_arrays(tables):
    for key, document in parse_snapshot_documents(tables):
        for path in b.ARRAY_PATHS:
            if len(array := b.get_list(document, f"derivedSection.{path}")) > 1:
                yield key, path, array


def prefix_buckets(tables):
    file_counts = Counter()
    for row in tables["study_files"]:
        file_counts.update(
            set(re.findall("NCT[0-9]{4}", row["file_path"].split("/")[-1]))
        )
    return [
        (prefix, file_counts[prefix], index)
        for index, prefix in enumerate(sorted(file_counts), 1)
    ]


def validate_json_files(tables):
    for row in tables["study_files"]:
        layout, records = parse_file_layout(row["content"])
        selected = is_selected(row["file_path"])
        null_key_count = sum(
            b.get_text(b.parse(text), b.KEY_PATH) is None for text in records
        )
        is_blocking = selected and layout == "malformed"
        yield row["file_path"], selected, layout, len(
            records
        ), null_key_count, is_blocking


def version_gate(tables):
    stamps = sorted(
        {b.stamp(row["study_record"]) for row in tables["study_snapshot"]} - {None}
    )
    if not stamps:
        return [(0, None, False, "No versionHolder found in dataset")]
    if len(stamps) == 1:
        return [(1, stamps[0], True, f"Single versionHolder found: {stamps[0]}")]
    message = f"Multiple versionHolders found ({len(stamps)} distinct values)"
    return [(len(stamps), stamps[0], False, message)]


def version_metadata(tables):
    envelope_counts = Counter(
        b.build_envelope(row["study_record"]) for row in tables["study_snapshot"]
    )
    return [(text, b.stamp(text), count) for text, count in envelope_counts.items()]


def snapshot_key_audit(tables):
    for key, rows in b.group_by(tables["study_snapshot"], "nct_id").items():
        distinct_count = len(
            {b.canonical(b.parse(row["study_record"])) for row in rows}
        )
        if key is None:
            yield key, "null_id", len(rows), distinct_count
            continue
        if not re.fullmatch("NCT[0-9]{8}", key):
            yield key, "bad_format", len(rows), distinct_count
        if len(rows) > 1:
            yield key, "repeated" if distinct_count == 1 else "conflicting", len(
                rows
            ), distinct_count


def split_components(tables):
    for row in tables["study_snapshot"]:
        payloads = (
            *b.components(row["study_record"]),
            b.build_envelope(row["study_record"]),
        )
        yield row["nct_id"], *payloads, *map(b.md5, payloads)


def arrays_to_sort(tables):
    return [
        ("source", key, path, b.canonical(array))
        for key, path, array in iter_multi_element_arrays(tables)
    ]


def sorted_arrays(tables):
    for key, path, array in iter_multi_element_arrays(tables):
        yield "source", key, path, b.canonical(b.sort_browse_array(array, path))


def browse_arrays_wide(tables):
    def serialize_array(document, path):
        value = b.get_path(document, f"derivedSection.{path}")
        if isinstance(value, list):
            value = b.sort_browse_array(value, path)
        return None if value is None else b.canonical(value)

    for key, document in parse_snapshot_documents(tables):
        yield key, *(serialize_array(document, path) for path in b.ARRAY_PATHS)


def extract_json_paths(tables):
    for key, document in parse_snapshot_documents(tables):
        for path in PATHS:
            value = b.get_path(document, path)
            length = len(value) if isinstance(value, list) else None
            yield key, path, b.canonical(value), b.get_text(document, path), length


def patch_documents(tables):
    for key, document in parse_snapshot_documents(tables):
        yield key, b.canonical(b.apply_merge_patch(document, b.parse(PATCH)))


def document_path_profile(tables):
    document_counts = Counter()
    occurrences = Counter()
    for _, document in parse_snapshot_documents(tables):
        typed_paths = [
            (path, json_type) for path, json_type, _ in b.iter_typed_values(document)
        ]
        document_counts.update(set(typed_paths))
        occurrences.update(typed_paths)
    return [
        (*typed_path, document_counts[typed_path], count)
        for typed_path, count in occurrences.items()
    ]
