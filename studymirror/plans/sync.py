"""Sync the stored tables with a full snapshot: validate, diff, export, merge, record provenance.

The snapshot must be complete, because any stored study missing from it is deleted.
"""

from collections.abc import Callable
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import current_timestamp, lit

from studymirror.errors import VersionError
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators import reports
from studymirror.operators.components import with_components
from studymirror.operators.diff import detect_deletions, detect_upserts
from studymirror.operators.keys import greatest_per_key
from studymirror.operators.merge import build_component_feed, select_component_upserts
from studymirror.operators.versions import summarize_stamps
from studymirror.plans.mirror import PROVENANCE, Mirror
from studymirror.plans.reporting import LOG, log_reports
from studymirror.runtime import (
    run_concurrently,
    session_settings,
    shuffle_partitions,
    known_input_bytes,
)
from studymirror.schema import (
    COMPONENTS,
    DOCUMENT,
    ENVELOPE,
    KEY,
    PAYLOAD,
    STAMP,
    Component,
)
from studymirror.sources.change_sets import ChangeSet
from studymirror.sources.splits import SPLIT_COLUMNS, ValidatedSnapshot
from studymirror.sources.stored import PendingCommit, write_bucketed_by_id
from studymirror.sources.versioned import ROWS_PART, VersionedFolder

# Each task sorts its entire output, so AQE must not coalesce several document buckets into one.
ONE_BUCKET_PER_TASK = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def require_single_version(
    snapshot: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> Row:
    """Log and return the result of the single-version check; raise ``VersionError`` if it fails."""
    result = summarize_stamps(snapshot, layout).first()
    if not result["ok"]:
        raise VersionError(result["message"])
    LOG.info("%s", result["message"])
    return result


def split_snapshot(mirror: Mirror, snapshot: DataFrame, path: str) -> None:
    """Validate and split ``snapshot``, then publish it to ``path`` as a ``ValidatedSnapshot``.

    Null-key rows and discarded duplicates are quarantined. This writes every component, so it is
    only worthwhile if the snapshot is diffed more than once.
    """
    version = require_single_version(snapshot, mirror.layout)
    mirror.create_tables()
    splits = VersionedFolder(mirror.spark, path)
    documents_df = snapshot.select(KEY, DOCUMENT)
    num_buckets = max(
        table.bucket_count(known_input_bytes(documents_df))
        for table in mirror.tables.values()
    )
    deduplicated_df = greatest_per_key(documents_df)
    if num_buckets != shuffle_partitions(mirror.spark):
        deduplicated_df = deduplicated_df.repartition(num_buckets, KEY)
    components_df = with_components(deduplicated_df, mirror.layout).select(
        *SPLIT_COLUMNS
    )

    output_dirs = splits.new_folders(ROWS_PART)
    mirror.set_aside({"snapshot": documents_df}, version[STAMP])
    with session_settings(mirror.spark, ONE_BUCKET_PER_TASK):
        file_properties = write_bucketed_by_id(
            components_df, output_dirs[ROWS_PART], num_buckets
        )
    splits.commit(output_dirs, version=version.asDict(), **file_properties)


def diff_snapshot(
    mirror: Mirror, snapshot: DataFrame | ValidatedSnapshot, **properties: Any
) -> ChangeSet:
    """Diff ``snapshot`` against the stored tables and publish the resulting change set.

    Nothing is written unless the snapshot passes version validation. Missing stored tables are
    created; existing ones are not modified. The commit records the reports and ``properties``.

    A snapshot that ``split_snapshot`` wrote for this mirror skips validation, quarantine and
    splitting.
    """
    is_split = isinstance(snapshot, ValidatedSnapshot)
    snapshot_df = snapshot.rows if is_split else snapshot
    version = (
        snapshot.version
        if is_split
        else require_single_version(snapshot_df, mirror.layout)
    )
    mirror.create_tables()
    properties.update(
        version_holder=version[STAMP], computed_after=mirror.last_change_sets()
    )

    tasks = [
        partial(_stage_change_set, mirror, snapshot_df, version["envelopes"], is_split)
    ]
    if not is_split:
        inputs = {"snapshot": snapshot_df.select(KEY, DOCUMENT)}
        tasks.insert(0, partial(mirror.set_aside, inputs, version[STAMP]))
    *_, (changes, summary) = run_concurrently(mirror.spark, *tasks)
    mirror.change_sets.commit(changes.folders, **summary, **properties)
    return changes


def apply_change_set(
    mirror: Mirror,
    changes: ChangeSet,
    before_commit: Callable[[Component], None] | None = None,
) -> list[Component]:
    """Merge a change set into the stored tables and return the components that were committed.

    Each table receives only its own changes and is skipped if it has none. Tables are written
    concurrently but committed sequentially, core first, each with the change set's version.
    If a run fails between the commits, reapplying the change set commits only the second table.

    ``before_commit`` is called before each table's commit step, even if the table is skipped, and
    can abort the run by raising.
    """
    spark = mirror.spark
    mirror.create_tables()
    summary = log_reports(
        spark,
        table_writes=table_writes(changes, mirror.layout),
        requested_changes=reports.apply_summary(changes.upserts, changes.deletions),
    )
    writes_by_table = {row["table_name"]: row for row in summary["table_writes"]}

    def needs_merge(part: Component) -> bool:
        already_applied = mirror.tables[part].last_change_set() == changes.identity
        return writes_by_table[part.table]["should_apply"] and not already_applied

    def stage_merge(part: Component) -> PendingCommit:
        feed_df = build_component_feed(changes.upserts, changes.deletions, part)
        version_col = lit(writes_by_table[part.table][STAMP]).cast("string")
        return mirror.tables[part].stage_merge(feed_df.withColumn(STAMP, version_col))

    to_merge = list(filter(needs_merge, COMPONENTS))
    _, *staged_merges = run_concurrently(
        spark,
        partial(_quarantine_inputs, mirror, changes),
        *(partial(stage_merge, p) for p in to_merge),
    )
    pending_commits = dict(zip(to_merge, staged_merges))
    for part in COMPONENTS:
        if before_commit:
            before_commit(part)
        if part in pending_commits:
            provenance = {
                name: writes_by_table[part.table][name] for name in PROVENANCE
            }
            pending_commits[part](change_set=changes.identity, **provenance)
    log_reports(spark, table_stats=reports.table_stats(*mirror.rows()))
    return to_merge


def sync_snapshot(mirror: Mirror, snapshot: DataFrame) -> ChangeSet:
    """Diff ``snapshot`` against the stored tables and apply the persisted change set."""
    changes = diff_snapshot(mirror, snapshot)
    apply_change_set(mirror, changes)
    return changes


def table_writes(
    changes: ChangeSet, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Report which tables a change set writes to and the version that each commit records."""
    return reports.pending_table_writes(
        changes.upserts, changes.deletions, changes.versions, layout
    )


def append_to_audit(writes_df: DataFrame, audit_path: str) -> None:
    """Append the ``table_writes`` rows flagged ``should_apply`` to a plain Parquet audit table."""
    audit_df = writes_df.filter("should_apply").drop("should_apply")
    audit_df.withColumn("recorded_at", current_timestamp()).write.parquet(
        audit_path, mode="append"
    )


def _stage_change_set(
    mirror: Mirror, snapshot: DataFrame, envelopes: list[str], is_split: bool
) -> tuple[ChangeSet, dict[str, list[dict]]]:
    """Stage a change set's upserts, deletions and versions, then summarize the staged data."""
    spark = mirror.spark
    raw_stored_dfs = (table.raw_rows() for table in mirror.tables.values())
    outputs = {
        "upserts": detect_upserts(snapshot, *mirror.rows(), mirror.layout, is_split),
        "deletions": detect_deletions(snapshot, *raw_stored_dfs),
        "versions": spark.createDataFrame(pa.table({ENVELOPE: envelopes})),
    }
    changes = ChangeSet(spark, mirror.change_sets.stage(outputs), settled=True)
    summary = log_reports(
        spark,
        change_counts=reports.change_counts(changes.upserts, changes.deletions),
        change_patterns=reports.change_patterns(changes.upserts),
    )
    return changes, summary


def _quarantine_inputs(mirror: Mirror, changes: ChangeSet) -> None:
    """Quarantine the rows that a merge discards, unless the diff has already done so."""
    if changes.settled:
        return
    inputs = {"deletions": changes.deletions.select(KEY, lit(None).cast("string"))}
    for part in COMPONENTS:
        inputs[f"{part.name}_upserts"] = select_component_upserts(
            changes.upserts, part
        ).select(KEY, PAYLOAD)
    mirror.set_aside(inputs)
