"""Queries that compare the snapshot with the stored tables, or sync copies of them."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from studymirror.analytics import identity, terms
from studymirror.operators import diff, fields
from studymirror.operators.skew import with_shuffle_hint
from studymirror.plans import recovery, sync
from studymirror.plans.trial import create_mirror_copy
from studymirror.schema import (
    COLUMNS_TO_UPDATE,
    COMPONENTS,
    CORE,
    DERIVED,
    ENVELOPE,
    KEY,
    OPERATION,
)
from studymirror.sources.tables import read_table, read_tables

SNAPSHOT = "study_snapshot"


def diff_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot's change set and return its inserts, updates and deletions."""
    snapshot = read_table(spark, data_dir, SNAPSHOT)
    changes = sync.diff_snapshot(create_mirror_copy(spark, data_dir), snapshot)
    columns_to_update = array_join(COLUMNS_TO_UPDATE, ",").alias(COLUMNS_TO_UPDATE)
    changes_df = changes.upserts.unionByName(
        changes.deletions, allowMissingColumns=True
    )
    return changes_df.select(
        KEY, OPERATION, columns_to_update, CORE.column, DERIVED.column, ENVELOPE
    )


def sync_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full sync and return the stored studies, flagging the components it wrote."""
    mirror = create_mirror_copy(spark, data_dir)
    changes = sync.sync_snapshot(mirror, read_table(spark, data_dir, SNAPSHOT))
    upserted = changes.upserts.select(KEY, CORE.changed, DERIVED.changed)
    written_flags = (
        col(c.changed).eqNullSafe(True).alias(f"{c.name}_written") for c in COMPONENTS
    )
    studies = mirror.studies().join(with_shuffle_hint(upserted), KEY, "left")
    return studies.select(KEY, CORE.column, DERIVED.column, *written_flags)


def resume_sync_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a sync interrupted between commits, then a recovery sync and a no-op sync."""
    snapshot = read_table(spark, data_dir, SNAPSHOT)
    return recovery.simulate_interrupted_sync(
        create_mirror_copy(spark, data_dir), snapshot
    )


def estimate_change_shares(
    spark: SparkSession, data_dir: str, error: float = 0.02
) -> DataFrame:
    """Cheaply estimate the fraction of the snapshot that a sync would write."""
    tables = read_tables(spark, data_dir, SNAPSHOT, CORE.table, DERIVED.table)
    return diff.estimate_change_shares(*tables, error=error)


def field_level_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes to each study's core record."""
    return fields.field_level_diff(*read_tables(spark, data_dir, SNAPSHOT, CORE.table))


def merge_patch_changeset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core update as a compact JSON merge patch."""
    return fields.merge_patch_changeset(
        *read_tables(spark, data_dir, SNAPSHOT, CORE.table)
    )


def browse_term_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the studies that gained, lost and retained each browse term."""
    return terms.count_browse_term_changes(
        *read_tables(spark, data_dir, SNAPSHOT, DERIVED.table)
    )


def rekeyed_study_matches(
    spark: SparkSession, data_dir: str, threshold: float = 0.6
) -> DataFrame:
    """Match deletions to inserts that are likely the same study under a new id."""
    tables = read_tables(spark, data_dir, SNAPSHOT, CORE.table)
    return identity.match_rekeyed_studies(*tables, threshold=Fraction(str(threshold)))
