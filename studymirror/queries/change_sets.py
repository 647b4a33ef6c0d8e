"""Queries that inspect the pending change set or run trial merges of it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studymirror.operators import merge, reports
from studymirror.plans import maintenance, recovery, sync
from studymirror.plans.trial import create_mirror_copy, load_pending_change_set
from studymirror.schema import CORE, DERIVED, KEY, PAYLOAD, STAMP
from studymirror.sources.scratch import scratch_folder
from studymirror.sources.tables import read_table, read_tables
from studymirror.sources.versioned import VersionedFolder

PENDING_TABLES = ("pending_upserts", "pending_deletions")


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the upserts per table and the deletions."""
    return reports.change_counts(*read_tables(spark, data_dir, *PENDING_TABLES))


def change_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of upserts that affect the core table, the derived table or both."""
    return reports.change_patterns(read_table(spark, data_dir, "pending_upserts"))


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of upserts and deletes for each stored table."""
    return merge.change_feed(*read_tables(spark, data_dir, *PENDING_TABLES))


def apply_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the requested changes by stored table and operation."""
    return reports.apply_summary(*read_tables(spark, data_dir, *PENDING_TABLES))


def pending_table_writes(
    spark: SparkSession, data_dir: str, audit_path: str | None = None
) -> DataFrame:
    """Report pending table writes and their versions, and record each in an audit table."""
    writes_df = sync.table_writes(load_pending_change_set(spark, data_dir))
    sync.append_to_audit(writes_df, audit_path or scratch_folder(spark, "audit"))
    return writes_df


def changeset_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the change set's actual effect on each row that it targets."""
    return merge.dry_run(
        *read_tables(spark, data_dir, *PENDING_TABLES, CORE.table, DERIVED.table)
    )


def apply_changeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and commit the change set in a scratch mirror, and return both resulting tables."""
    changes = load_pending_change_set(spark, data_dir)
    mirror = create_mirror_copy(spark, data_dir)
    sync.apply_change_set(mirror, changes)
    return merge.union_components(
        lambda part: mirror.tables[part]
        .rows()
        .select(KEY, col(part.column).alias(PAYLOAD))
    )


def rollback_changeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inverse change set after verifying that applying both restores the tables."""
    changes = load_pending_change_set(spark, data_dir)
    return recovery.verify_rollback(create_mirror_copy(spark, data_dir), changes).drop(
        STAMP
    )


def refresh_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh study counts per condition term and return the old and new counts."""
    term_counts = VersionedFolder(spark, scratch_folder(spark, "term_counts"))
    derived_df = read_table(spark, data_dir, DERIVED.table)
    maintenance.refresh_term_counts(
        term_counts, derived_df, load_pending_change_set(spark, data_dir)
    )
    return term_counts.read(maintenance.TERM_COUNTS_SCHEMA)
