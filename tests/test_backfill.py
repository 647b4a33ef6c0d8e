"""Test that batched backfills match sequential syncs, including after an interrupted run."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from studymirror.plans.backfill import build_download_report, sync_downloads
from studymirror.plans.mirror import Mirror
from studymirror.plans.sync import sync_snapshot
from studymirror.plans.trial import create_empty_mirror, create_mirror_copy
from studymirror.schema import HISTORY_SCHEMA
from studymirror.sources import scratch
from studymirror.sources.change_sets import ChangeSet
from studymirror.sources.tables import read_table
from tests.brute_force import downloads
from tests.support.inputs import crash_at_commit
from tests.support.mirrors import assert_fully_synced
from tests.support.registry import make_study_json
from tests.support.tables import assert_same_rows


@pytest.mark.parametrize(
    ("folder", "skipped", "per_pass"),
    [
        ("studies_derived", 3, 16),
        ("downloads", 2, 16),
        ("backlogs", 1, 4),
        ("backlogs", 5, 1),
    ],
)
def test_backfill_resumes_after_crash(spark, data_folder, folder, skipped, per_pass):
    data = data_folder("odd")
    mirror = create_empty_mirror(spark)
    history_df = read_table(spark, data.path, "snapshot_history")
    with crash_at_commit(folder, skipped):
        sync_downloads(mirror, history_df, per_pass)

    for _ in range(2):
        sync_downloads(Mirror(spark, mirror.path), history_df)
    assert_fully_synced(mirror, data.tables)


def test_backfill_change_sets_match_sequential_syncs(spark, data_folder):
    data = data_folder("odd")
    days = [download.day for download in downloads.accepted(data.tables)[:2]]
    history_df = read_table(spark, data.path, "snapshot_history")
    batched = create_mirror_copy(spark, data.path)
    sequential = create_mirror_copy(spark, data.path)
    sync_downloads(batched, history_df.filter(col("download_date").isin(days)))

    for day, commit in zip(days, batched.change_sets.history(), strict=True):
        actual = ChangeSet.of_commit(spark, commit)
        expected = sync_snapshot(
            sequential, history_df.filter(col("download_date") == day)
        )
        assert_same_rows(actual.upserts, expected.upserts)
        assert_same_rows(actual.deletions, expected.deletions)
        assert_same_rows(actual.versions, expected.versions)
    assert_same_rows(batched.studies(), sequential.studies())
    assert_same_rows(batched.provenance(), sequential.provenance())


def test_writes_only_changed_documents_and_committed_versions(
    spark, data_folder, monkeypatch
):
    data = data_folder("sf0.001")
    mirror = create_empty_mirror(spark)
    original_write = scratch.write_table
    document_counts = []

    def spy_write_table(df, path):
        written_df = original_write(df, path)
        if "core_study_record" in written_df.columns:
            document_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    sync_downloads(mirror, read_table(spark, data.path, "snapshot_history"))

    change_sets = (
        ChangeSet.of_commit(spark, commit) for commit in mirror.change_sets.history()
    )
    assert sum(document_counts) == sum(
        change_set.upserts.count() for change_set in change_sets
    )
    versions = list(Path(mirror.path).glob("studies_*/data/*/rows/step=*"))
    assert (
        len(versions)
        == mirror.provenance().count()
        < 2 * mirror.change_sets.latest().number
    )


def test_reports_late_downloads_once_and_quarantines_invalid_rows(spark):
    def make_download(day, *nct_ids):
        rows = [
            (date(2026, 1, day), nct_id, make_study_json(nct_id)) for nct_id in nct_ids
        ]
        return spark.createDataFrame(rows, HISTORY_SCHEMA)

    mirror = create_empty_mirror(spark)
    for df in (
        make_download(5, "A", None),
        make_download(1, "B"),
        make_download(1, "B"),
        make_download(3, "C"),
    ):
        sync_downloads(mirror, df)

    report = (
        build_download_report(mirror, with_reason=True)
        .orderBy("download_date")
        .collect()
    )
    assert [(row[0].day, row["accepted"]) for row in report] == [
        (1, False),
        (3, False),
        (5, True),
    ]
    assert "after the download of 2026-01-05" in report[1]["message"]
    assert_same_rows(mirror.studies().select("nct_id"), [("A",)])
    quarantined_row = ("download 2026-01-05", None, make_study_json(None), "null_id", 1)
    assert_same_rows(mirror.quarantined(), [quarantined_row])


def test_trace_omits_rows_unchanged_since_previous_download(
    spark, monkeypatch, as_if_large
):
    studies = [(nct_id, make_study_json(nct_id)) for nct_id in "ABC"]
    updated_row = ("B", make_study_json("B", status="COMPLETED"))
    null_id_row = (None, make_study_json(None))
    days = [
        [null_id_row],
        studies,
        [*studies, studies[0], null_id_row],
        [studies[0], updated_row],
    ]
    rows = [
        (date(2026, 1, n), *row) for n, day in enumerate(days, start=1) for row in day
    ]
    history_df = spark.createDataFrame(rows, HISTORY_SCHEMA)
    mirror = create_empty_mirror(spark)
    original_write = scratch.write_table
    traced_keys = []

    def spy_write_table(df, path):
        written_df = original_write(df, path)
        if (
            "leaves" in written_df.columns
            and "core_study_record" not in written_df.columns
        ):
            traced_keys.append(
                sorted(map(tuple, written_df.select("step", "nct_id").collect()))
            )
        return written_df

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    sync_downloads(mirror, history_df.filter(col("download_date") == date(2026, 1, 1)))
    sync_downloads(mirror, history_df)

    assert traced_keys == [[], [(1, "A"), (1, "B"), (1, "C"), (2, "C"), (3, "B")]]
    columns = ("download_date", "nct_id", "study_record")
    assert_fully_synced(
        mirror, {"snapshot_history": [dict(zip(columns, row)) for row in rows]}
    )
