"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from studymirror.plans.backfill import build_download_report
from studymirror.plans.mirror import Mirror
from studymirror.schema import CHANGE_LOG_SCHEMA, CORE, HISTORY_SCHEMA, SNAPSHOT_SCHEMA
from studymirror.streaming import ingest, monitors
from studymirror.streaming.detect import ChangeDetector, start_change_detection
from studymirror.streaming.downloads import (
    notify_download_complete,
    start_download_sync,
)
from studymirror.streaming.replica import Replica, start_replica
from studymirror.streaming.runner import read_parquet_stream
from tests.brute_force import basics as b
from tests.brute_force import change_log, documents, downloads
from tests.support.inputs import crash_at_commit, write_files
from tests.support.mirrors import assert_fully_synced
from tests.support.registry import make_study_json
from tests.support.tables import assert_same_rows, write_rows


@pytest.fixture
def tables(data_folder):
    return data_folder("odd").tables


class Inbox:
    """A streaming source directory that receives one Parquet file per micro-batch."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.files = 0

    def deliver(self, *batches):
        for rows in batches:
            self.files += 1
            path = write_rows(
                self.folder / f"{self.files:03d}.parquet", self.schema, rows
            )
            # Spark processes files in modification time order, so each needs a distinct mtime.
            os.utime(path, (self.files, self.files))

    def stream(self):
        return read_parquet_stream(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


def test_files_are_ingested_exactly_once_after_failure(spark, tables, tmp_path):
    files = {row["file_path"]: row["content"] for row in tables["study_files"]}
    paths, output = sorted(files), f"{tmp_path}/out"
    notification_dir = write_files(
        tmp_path / "notices", {str(n): "\n".join(paths[n::3]) for n in range(3)}
    )
    input_dir = write_files(tmp_path / "in", {path: files[path] for path in paths[::3]})

    def run():
        stream_df = ingest.stream_notified_files(
            spark, input_dir, notification_dir, notices_per_batch=1
        )
        ingest.start_ingest(stream_df, output).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run()
    write_files(input_dir, files)
    run()
    run()

    records = list(documents.iter_json_records(tables["study_files"]))
    expected = [
        (*location, b.stamp(text), *b.components(text)) for *location, text in records
    ]
    assert_same_rows(ingest.read_ingested_records(spark, output), expected)
    rejected = {path for path in paths if path.endswith(".json")} - {
        row[0] for row in records
    }
    reasons = [(path, documents.parse_file_layout(files[path])[0]) for path in rejected]
    assert_same_rows(ingest.read_quarantined_files(spark, output), reasons)


def test_downloads_are_synced_once_and_only_when_complete(spark, tables, tmp_path):
    inbox = f"{tmp_path}/inbox"
    rows_by_day = sorted(
        b.group_by(tables["snapshot_history"], "download_date").items()
    )

    def write_download_file(day, name, rows):
        write_rows(
            f"{inbox}/documents/download_date={day}/{name}.parquet",
            SNAPSHOT_SCHEMA,
            rows,
        )

    def run():
        mirror = Mirror(spark, f"{tmp_path}/mirror")
        start_download_sync(mirror, inbox, downloads_per_batch=5).awaitTermination()
        return mirror

    *complete_downloads, (last_day, last_rows) = rows_by_day
    for day, rows in complete_downloads:
        write_download_file(day, "all", rows)
        notify_download_complete(spark, inbox, day, len(rows))
    write_download_file(last_day, "first", last_rows[:5])
    with crash_at_commit("studies_derived", skipped=2):
        run()
    assert build_download_report(run()).count() == len(complete_downloads)

    write_download_file(last_day, "rest", last_rows[5:])
    notify_download_complete(spark, inbox, last_day, len(last_rows))
    assert_fully_synced(run(), tables)


def test_download_with_fewer_rows_than_expected_is_not_synced(spark, tmp_path):
    day = date(2026, 1, 1)
    mirror = Mirror(spark, f"{tmp_path}/mirror")
    rows = [{"nct_id": "A", "study_record": make_study_json("A")}]
    write_rows(
        tmp_path / f"documents/download_date={day}/0.parquet", SNAPSHOT_SCHEMA, rows
    )
    notify_download_complete(spark, str(tmp_path), day, documents=2)

    with pytest.raises(StreamingQueryException, match="Not as announced"):
        start_download_sync(mirror, str(tmp_path)).awaitTermination()
    assert build_download_report(mirror).isEmpty()


def test_replica_handles_late_and_duplicate_changes_after_crash(
    spark, tables, tmp_path
):
    log = tables["change_log"]
    inbox = Inbox(spark, tmp_path / "in", CHANGE_LOG_SCHEMA)
    newest_first = sorted(log, key=lambda row: row["changed_at"], reverse=True)
    inbox.deliver(
        *(newest_first[offset : offset + 200] for offset in range(0, len(log), 200))
    )
    with crash_at_commit("studies_derived", skipped=1):
        start_replica(
            inbox.stream(), Replica(spark, f"{tmp_path}/out")
        ).awaitTermination()

    replica = Replica(spark, f"{tmp_path}/out")
    inbox.deliver([row for row in log[:100] if row["nct_id"] is not None])
    start_replica(inbox.stream(), replica).awaitTermination()

    assert_same_rows(replica.rows(), change_log.replica_rows(tables))
    assert replica.quarantined().count() == sum(row["nct_id"] is None for row in log)
    rewrite_flags = [
        commit.base == commit.number for commit in replica.tables[CORE].history()
    ]
    assert any(rewrite_flags[1:]) and not all(rewrite_flags)


@pytest.mark.parametrize("crash_at", ["changes", "known"])
def test_changes_are_detected_exactly_once_after_crash(
    spark, tables, tmp_path, crash_at
):
    inbox = Inbox(spark, tmp_path / "in", HISTORY_SCHEMA)
    history = tables["snapshot_history"]
    inbox.deliver(
        *([r for r in history if r["download_date"].day // 10 == n] for n in range(3))
    )

    def run():
        detector = ChangeDetector(spark, f"{tmp_path}/out")
        start_change_detection(inbox.stream(), detector).awaitTermination()
        return detector

    with crash_at_commit(crash_at, skipped=1):
        run()
    assert_same_rows(run().changes(), downloads.detected_changes(tables))


def test_change_counts_recover_from_crash_and_ignore_duplicates(
    spark, tables, tmp_path
):
    log = tables["change_log"]
    inbox = Inbox(spark, tmp_path / "in", CHANGE_LOG_SCHEMA)
    output = f"{tmp_path}/counts"
    inbox.deliver(log[::2], log[1::2], log[:300])
    with crash_at_commit("counts", skipped=1):
        monitors.start_change_counts(inbox.stream(), output).awaitTermination()
    partial_counts = change_log.daily_pattern_counts({"change_log": log[::2]})
    assert_same_rows(monitors.read_change_counts(spark, output), partial_counts)

    monitors.start_change_counts(inbox.stream(), output).awaitTermination()
    expected = change_log.daily_pattern_counts(tables)
    assert_same_rows(monitors.read_change_counts(spark, output), expected)
    # The changelog files show that the job uses RocksDB, though the session is not configured to.
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
    assert any(tmp_path.glob("counts/progress/state/**/*.changelog"))


def test_monitor_flags_mixed_version_download_immediately(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", HISTORY_SCHEMA)
    output = f"{tmp_path}/out"
    day = date(2026, 1, 1)

    def run_monitor(*versions):
        inbox.deliver(
            [
                {"download_date": day, "study_record": make_study_json("A", v)}
                for v in versions
            ]
        )
        monitors.start_version_monitor(inbox.stream(), output).awaitTermination()
        return monitors.read_version_statuses(spark, output).collect()

    assert run_monitor(None) == [(day, 1, 1, None, None, False)]
    assert run_monitor("v1", "v1") == [(day, 3, 1, "v1", "v1", True)]
    assert run_monitor("V1") == [(day, 4, 1, "V1", "v1", False)]


def test_stream_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "in", HISTORY_SCHEMA)
    output = f"{tmp_path}/out"
    rows = [{"download_date": date(2026, 1, 1), "study_record": make_study_json("A")}]
    inbox.deliver(rows)
    query = monitors.start_version_monitor(
        inbox.stream(), output, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        # Files must appear atomically to a running stream, so write elsewhere and then hard-link.
        late_file = write_rows(tmp_path / "late.parquet", HISTORY_SCHEMA, rows)
        (inbox.folder / "late.parquet").hardlink_to(late_file)
        query.processAllAvailable()
    finally:
        query.stop()
    assert monitors.read_version_statuses(spark, output).first()["documents"] == 2


def test_small_batch_appends_only_changed_digests(spark, tmp_path):
    def make_batch(day, records):
        rows = [
            (date(2026, 1, day), f"S{number}", record)
            for number, record in enumerate(records)
        ]
        return spark.createDataFrame(rows, HISTORY_SCHEMA)

    detector = ChangeDetector(spark, f"{tmp_path}/out")
    detector.take_batch(make_batch(1, [make_study_json("any")] * 200), 0)
    detector.take_batch(
        make_batch(2, [make_study_json("any"), make_study_json("other")]), 1
    )
    appended_df = spark.read.parquet(detector.known.latest().folders["rows"])
    assert_same_rows(appended_df.select("nct_id"), [("S1",)])

    detector.take_batch(make_batch(3, [make_study_json("any")] * 3), 2)
    updates_df = detector.changes().filter("operation_type = 'UPDATE'").select("nct_id")
    assert_same_rows(updates_df, [("S1",)] * 2)


def test_late_download_is_reported_as_rejected(spark, tmp_path):
    mirror = Mirror(spark, f"{tmp_path}/out")
    rows = [{"nct_id": "A", "study_record": make_study_json("A")}]
    for day in (date(2026, 1, 2), date(2026, 1, 1)):
        write_rows(
            tmp_path / f"documents/download_date={day}/0.parquet", SNAPSHOT_SCHEMA, rows
        )
        notify_download_complete(spark, str(tmp_path), day, documents=1)
        start_download_sync(mirror, str(tmp_path)).awaitTermination()
    assert [
        row["accepted"] for row in sorted(build_download_report(mirror).collect())
    ] == [False, True]
