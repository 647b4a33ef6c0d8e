"""Queries that run individual sync steps so that their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit, md5

from studymirror.functions.json_edits import NormalizationRules
from studymirror.layout import STUDY_LAYOUT
from studymirror.operators import diff, documents, merge, reports, versions
from studymirror.operators.keys import greatest_per_key
from studymirror.plans import sync
from studymirror.plans.trial import (
    create_empty_mirror,
    create_mirror_copy,
    load_pending_change_set,
)
from studymirror.schema import (
    COLUMNS_TO_UPDATE,
    CORE,
    DERIVED,
    KEY,
    PAYLOAD,
    STAMP,
    Component,
)
from studymirror.sources.tables import read_table, read_tables

SNAPSHOT = "study_snapshot"


def extract_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot document with the key extracted from its content."""
    return documents.with_keys(read_table(spark, data_dir, SNAPSHOT))


def strip_volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each full document as canonical JSON with its version stamp removed."""
    rules = NormalizationRules.of(ignored=[STUDY_LAYOUT.full_stamp_path])
    return documents.normalize_documents(read_table(spark, data_dir, SNAPSHOT), rules)


def distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's distinct non-null version stamps."""
    envelopes_df = versions.version_metadata(read_table(spark, data_dir, SNAPSHOT))
    return envelopes_df.select(STAMP).dropna().distinct()


def state_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change counts of an initial diff against newly created, empty stored tables."""
    changes = sync.diff_snapshot(
        create_empty_mirror(spark), read_table(spark, data_dir, SNAPSHOT)
    )
    return reports.change_counts(changes.upserts, changes.deletions)


def state_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw stored row with the MD5 hash of its payload."""

    def read_with_hash(part: Component) -> DataFrame:
        df = read_table(spark, data_dir, part.table).toDF(KEY, PAYLOAD)
        return df.withColumn("payload_hash", md5(PAYLOAD))

    return merge.union_components(read_with_hash)


def detect_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's new and changed studies with their change flags. Nothing is written."""
    snapshot, *stored_dfs = read_tables(
        spark, data_dir, SNAPSHOT, CORE.table, DERIVED.table
    )
    return _stringify_columns_to_update(
        diff.detect_upserts(snapshot, *map(greatest_per_key, stored_dfs))
    )


def detect_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored studies missing from the snapshot, with the tables that contain them."""
    tables = read_tables(spark, data_dir, SNAPSHOT, CORE.table, DERIVED.table)
    return _stringify_columns_to_update(diff.detect_deletions(*tables))


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot and stored rows that a sync would quarantine for a null or duplicate key."""
    snapshot = read_table(spark, data_dir, SNAPSHOT)
    return create_mirror_copy(spark, data_dir).rows_to_quarantine(
        {"snapshot": snapshot}
    )


def route_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending upserts for each stored table."""
    upserts_df = read_table(spark, data_dir, "pending_upserts")
    return _stringify_columns_to_update(
        merge.union_components(lambda p: merge.select_component_upserts(upserts_df, p))
    )


def pick_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the version envelope that a commit would record for the pending upserts."""
    return versions.pick_version(read_table(spark, data_dir, "pending_upserts"))


def merge_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the core table after merging the pending change set. Nothing is written."""
    return _merge_pending_changes(spark, data_dir, CORE)


def merge_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the derived table after merging the pending change set. Nothing is written."""
    return _merge_pending_changes(spark, data_dir, DERIVED)


def commit_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pending change set to a scratch mirror and return the commit provenance."""
    mirror = create_mirror_copy(spark, data_dir)
    sync.apply_change_set(mirror, load_pending_change_set(spark, data_dir))
    return mirror.provenance()


def _merge_pending_changes(
    spark: SparkSession, data_dir: str, part: Component
) -> DataFrame:
    changes = load_pending_change_set(spark, data_dir)
    stored_df = greatest_per_key(read_table(spark, data_dir, part.table))
    feed_df = merge.build_component_feed(changes.upserts, changes.deletions, part)
    merge_inputs = (
        df.withColumn(STAMP, lit(None).cast("string")) for df in (stored_df, feed_df)
    )
    return merge.merge_feed(*merge_inputs, part).drop(STAMP)


def _stringify_columns_to_update(changes_df: DataFrame) -> DataFrame:
    return changes_df.withColumn(COLUMNS_TO_UPDATE, array_join(COLUMNS_TO_UPDATE, ","))
