"""Streaming aggregations published after every micro-batch. Each produces a few rows per day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from studymirror.analytics.activity import DAY_COLUMN, change_day
from studymirror.functions.changes import is_operation, pattern_from_components
from studymirror.functions.columns import seconds_between
from studymirror.functions.documents import peek_version_stamp
from studymirror.functions.json_values import as_text
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.schema import CHANGE_ID, CHANGED_AT, DELETE, DOCUMENT, DOWNLOAD, STAMP
from studymirror.sources.versioned import VersionedFolder
from studymirror.streaming.runner import start_aggregate_sink

LATE_AFTER_SECONDS = 24 * 3600

COUNTS_SCHEMA = (
    f"{DAY_COLUMN} date, change_pattern string, changes bigint, late_changes bigint"
)
VERSION_STATUS_SCHEMA = (
    f"{DOWNLOAD} date, documents bigint, unstamped bigint, least_version string, "
    "greatest_version string, ok boolean"
)


def start_change_counts(
    changes_df: DataFrame, output_path: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates change-log rows by ID and counts them by day and pattern.

    There is no watermark because late data must never be dropped, so every change ID stays in the
    RocksDB state store.
    """
    pattern = when(is_operation(DELETE), DELETE).otherwise(pattern_from_components())
    is_late = seconds_between(col(CHANGED_AT), col("received_at")) > LATE_AFTER_SECONDS
    counts_df = (
        changes_df.select(
            CHANGE_ID,
            change_day(),
            pattern.alias("change_pattern"),
            is_late.alias("late"),
        )
        .dropDuplicates([CHANGE_ID])
        .groupBy(DAY_COLUMN, "change_pattern")
        .agg(count("*").alias("changes"), count_if("late").alias("late_changes"))
    )
    return start_aggregate_sink(counts_df, output_path, every)


def read_change_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the change counts as of the latest micro-batch."""
    return VersionedFolder(spark, output_path).read(COUNTS_SCHEMA)


def start_version_monitor(
    documents_df: DataFrame,
    output_path: str,
    layout: DocumentLayout = STUDY_LAYOUT,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that checks each download for version consistency as its documents arrive.

    A download is inconsistent as soon as its minimum and maximum version stamps differ, so only
    fixed-size state is needed per download.
    """
    min_version = F.min(STAMP)
    max_version = F.max(STAMP)
    statuses_df = (
        documents_df.select(
            DOWNLOAD, as_text(peek_version_stamp(col(DOCUMENT), layout)).alias(STAMP)
        )
        .groupBy(DOWNLOAD)
        .agg(
            count("*").alias("documents"),
            count_if(col(STAMP).isNull()).alias("unstamped"),
            min_version.alias("least_version"),
            max_version.alias("greatest_version"),
            coalesce(min_version == max_version, lit(False)).alias("ok"),
        )
    )
    return start_aggregate_sink(statuses_df, output_path, every)


def read_version_statuses(spark: SparkSession, output_path: str) -> DataFrame:
    """Read each download's version consistency status as of the latest micro-batch."""
    return VersionedFolder(spark, output_path).read(VERSION_STATUS_SCHEMA)
