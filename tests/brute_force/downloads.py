"""Reference implementations of the queries over a history of full snapshot downloads."""

from collections import Counter, defaultdict
from datetime import date
from itertools import groupby, pairwise
from typing import NamedTuple

from tests.brute_force import basics as b


class Download(NamedTuple):
    day: date
    stamps: list
    studies: dict
    texts: list


def get_all_downloads(tables):
    downloads = []
    for day, rows in sorted(
        b.group_by(tables["snapshot_history"], "download_date").items()
    ):
        texts = [row["study_record"] for row in rows]
        stamps = sorted(set(map(b.stamp, texts)) - {None})
        downloads.append(
            Download(day, stamps, b.max_text_by_id(rows, "study_record"), texts)
        )
    return downloads


def accepted(tables):
    return [
        download for download in get_all_downloads(tables) if len(download.stamps) == 1
    ]


def iter_consecutive_texts(tables):
    for before, after in pairwise(accepted(tables)):
        for key in before.studies.keys() & after.studies.keys():
            yield after.day, before.studies[key], after.studies[key]


def synced_studies(tables):
    """Return the studies stored after all downloads, with each component's last-modified version."""
    state = {}
    for download in accepted(tables):
        previous_state, state = state, {}
        for key, text in download.studies.items():
            old_payloads, old_stamps = previous_state.get(
                key, ((None, None), (None, None))
            )
            payloads = b.components(text)
            comparisons = zip(payloads, old_payloads, old_stamps)
            state[key] = payloads, [
                s if new == old else download.stamps[0] for new, old, s in comparisons
            ]
    return [(key, *payloads, *stamps) for key, (payloads, stamps) in state.items()]


def detected_changes(tables):
    """Yield an INSERT when a study first appears and an UPDATE whenever its components change."""
    last_seen = {}
    for download in get_all_downloads(tables):
        for key, text in download.studies.items():
            payloads = b.components(text)
            change_flags = [
                new != old
                for new, old in zip(payloads, last_seen.get(key, (None, None)))
            ]
            if any(change_flags):
                yield key, download.day, (
                    "UPDATE" if key in last_seen else "INSERT"
                ), *change_flags
            last_seen[key] = payloads


def download_guard(tables):
    baseline = None
    for download in get_all_downloads(tables):
        day, stamps, studies, _ = download
        missing_count = (
            len(baseline.studies.keys() - studies.keys()) if baseline else None
        )
        if len(stamps) != 1:
            status = "mixed_stamps" if stamps else "no_stamp"
        elif baseline and stamps[0] < baseline.stamps[0]:
            status = "stale"
        else:
            status = (
                "shrunk"
                if baseline and missing_count * 10 > len(baseline.studies)
                else "ok"
            )
        yield day, len(studies), len(stamps), min(
            stamps, default=None
        ), missing_count, status
        baseline = download if len(stamps) == 1 else baseline


def backfill_downloads(tables):
    state = {}
    for day, stamps, studies, _ in get_all_downloads(tables):
        if len(stamps) != 1:
            yield day, False, None, 0, 0, 0, 0, 0, len(state)
            continue
        new = {key: b.components(text) for key, text in studies.items()}
        inserts, deletions = len(new.keys() - state.keys()), len(
            state.keys() - new.keys()
        )
        upserts = [
            sum(k not in state or state[k][i] != new[k][i] for k in new) for i in (0, 1)
        ]
        commits = sum(bool(count or deletions) for count in upserts)
        yield day, True, stamps[0], inserts, deletions, *upserts, commits, len(new)
        state = new


def study_version_history(tables):
    downloads = accepted(tables)
    next_dates = dict(pairwise(download.day for download in downloads))
    for key in {key for download in downloads for key in download.studies}:
        for component in b.COMPONENT_COLUMNS:
            runs = groupby(
                downloads,
                lambda download: b.component(download.studies.get(key), component),
            )
            versions = [
                (payload, list(run)) for payload, run in runs if payload is not None
            ]
            for version_number, (payload, run) in enumerate(versions, 1):
                validity_period = (run[0].day, next_dates.get(run[-1].day))
                yield key, component, version_number, *validity_period, run[0].stamps[
                    0
                ], payload


def bucket_fingerprints(tables):
    previous_buckets = {}
    for download in get_all_downloads(tables):
        buckets = defaultdict(lambda: [0, 0, 0])
        for key, text in download.studies.items():
            hashes = [
                int(b.md5(f"{key}|{payload}")[:8], 16) for payload in b.components(text)
            ]
            for index, increment in enumerate([1, *hashes]):
                buckets[b.bucket(key)][index] += increment
        for bucket, fingerprint in buckets.items():
            yield download.day, bucket, *fingerprint, previous_buckets.get(
                bucket
            ) == fingerprint
        previous_buckets = buckets


def diff_downloads_custom_rules(tables):
    def normalize(text):
        document = b.without(
            b.parse(text),
            "derivedSection",
            "protocolSection.statusModule.lastUpdateSubmitDate",
            "protocolSection.designModule.phases",
            "protocolSection.identificationModule.orgStudyIdInfo",
            "protocolSection.identificationModule.orgStudyId",
        )
        for path in ("contactsLocationsModule.locations", "conditionsModule.keywords"):
            b.get_list(document, f"protocolSection.{path}").sort(key=b.canonical)
        return b.canonical(document)

    snapshots = [download.studies for download in get_all_downloads(tables)] or [{}]
    first, last = snapshots[0], snapshots[-1]
    for key in first.keys() | last.keys():
        if key not in first or key not in last:
            yield key, "INSERT" if key in last else "DELETE"
        elif normalize(first[key]) != normalize(last[key]):
            yield key, "UPDATE"


def normalization_savings(tables):
    normalizers = {
        "identical": str,
        "layout_only": lambda text: b.canonical(b.parse(text)),
        "stamp_only": lambda text: b.canonical(b.without(b.parse(text), b.STAMP_PATH)),
        "order_only": b.components,
    }
    counts = Counter(
        (
            day,
            next(
                (label for label, fn in normalizers.items() if fn(old) == fn(new)),
                "real",
            ),
        )
        for day, old, new in iter_consecutive_texts(tables)
    )
    return [(*group_key, count) for group_key, count in counts.items()]


def unordered_array_discovery(tables):
    counts = defaultdict(lambda: [0, 0, 0])
    for _, *texts in iter_consecutive_texts(tables):
        old, new = (b.leaves(b.parse(text)) for text in texts)
        for path in old:
            if isinstance(old[path], list) and isinstance(new.get(path), list):
                before, after = (
                    [b.canonical(e) for e in leaves[path]] for leaves in (old, new)
                )
                counts[path][0] += 1
                counts[path][1] += before != after and sorted(before) == sorted(after)
                counts[path][2] += sorted(before) != sorted(after)
    return [(path, *path_counts) for path, path_counts in counts.items()]


def schema_drift(tables):
    def profile_schema(download):
        path_sets = (
            {node[:2] for node in b.iter_typed_values(b.parse(t))}
            for t in download.texts
        )
        return Counter(typed_path for paths in path_sets for typed_path in paths)

    for before, after in pairwise(get_all_downloads(tables)):
        old = profile_schema(before)
        new = profile_schema(after)
        for typed_path in old.keys() ^ new.keys():
            drift = "appeared" if typed_path in new else "vanished"
            yield after.day, *typed_path, drift, old[typed_path] + new[typed_path]
