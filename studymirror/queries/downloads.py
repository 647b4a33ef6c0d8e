"""Queries over a series of full downloads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from studymirror.functions.json_edits import NormalizationRules
from studymirror.operators import downloads, profile
from studymirror.operators.diff import diff_first_and_last
from studymirror.plans import backfill
from studymirror.plans.trial import create_empty_mirror
from studymirror.schema import DOCUMENT, DOWNLOAD, KEY
from studymirror.sources.scratch import materialize
from studymirror.sources.tables import read_table, get_table_path

# Paths to ignore for consumers who track study content rather than administrative changes.
ADMINISTRATIVE_PATHS = (
    "derivedSection",
    "protocolSection.statusModule.lastUpdateSubmitDate",
    "protocolSection.designModule.phases",
    "protocolSection.identificationModule.orgStudyIdInfo",
    "protocolSection.identificationModule.orgStudyId",
)
UNORDERED_CORE_ARRAYS = (
    "protocolSection.contactsLocationsModule.locations",
    "protocolSection.conditionsModule.keywords",
)


def download_guard(
    spark: SparkSession, data_dir: str, max_loss_percent: int = 10
) -> DataFrame:
    """Check each download for missing, mixed or stale version stamps and excessive study loss."""
    return downloads.download_guard(_read_history(spark, data_dir), max_loss_percent)


def backfill_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all downloads in order into an empty mirror and report the changes from each."""
    mirror = create_empty_mirror(spark)
    backfill.sync_downloads(mirror, _read_history(spark, data_dir))
    return backfill.build_download_report(mirror)


def study_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a table with the validity period of each version of each component."""
    return materialize(
        downloads.study_version_history(_read_history(spark, data_dir)), output
    )


def bucket_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each prefix bucket in each download and flag the unchanged buckets."""
    return downloads.bucket_fingerprints(_read_history(spark, data_dir))


def diff_downloads_custom_rules(
    spark: SparkSession,
    data_dir: str,
    ignored: Sequence[str] = ADMINISTRATIVE_PATHS,
    unordered: Sequence[str] = UNORDERED_CORE_ARRAYS,
    table: str = "snapshot_history",
    key: str = KEY,
    document: str = DOCUMENT,
    download: str = DOWNLOAD,
) -> DataFrame:
    """Diff the studies in the first and last downloads using the given normalization rules.

    ``table`` may hold any keyed documents; ``key``, ``document`` and ``download`` name its columns.
    """
    history_df = spark.read.parquet(get_table_path(data_dir, table))
    return diff_first_and_last(
        history_df, NormalizationRules.of(ignored, unordered), key, document, download
    )


def normalization_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes between downloads caused only by formatting, version stamp or array order."""
    return downloads.normalization_savings(_read_history(spark, data_dir))


def unordered_array_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each array changes only in element order between downloads."""
    return downloads.unordered_array_discovery(_read_history(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find JSON paths and value types added or removed between consecutive downloads."""
    return profile.schema_drift(_read_history(spark, data_dir))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_history")
