"""Queries over the change log. Timestamp arguments are ISO 8601 strings interpreted as UTC."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from studymirror.analytics import activity, edits
from studymirror.functions.columns import instant
from studymirror.models import amendments
from studymirror.models.saved import load_or_train
from studymirror.operators import audits, change_log
from studymirror.plans import maintenance
from studymirror.schema import CHANGE_ID, CHANGE_LOG_SCHEMA, CHANGED_AT, KEY
from studymirror.sources.scratch import materialize, scratch_folder
from studymirror.sources.tables import read_table
from studymirror.sources.versioned import VersionedFolder


def change_log_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logged changes that are invalid transitions from the study's previous change."""
    return audits.change_log_sequence_audit(_read_change_log(spark, data_dir))


def state_as_of_version(
    spark: SparkSession, data_dir: str, version: str = "2025-06-30"
) -> DataFrame:
    """Reconstruct the stored tables as of a version stamp."""
    return change_log.state_as_of_version(_read_change_log(spark, data_dir), version)


def squash_change_log(
    spark: SparkSession,
    data_dir: str,
    start: str = "2025-07-01",
    end: str = "2025-10-01",
    output: str | None = None,
) -> DataFrame:
    """Write a period's net changes as one change set, so that a lagging replica can catch up."""
    period = map(datetime.fromisoformat, (start, end))
    return materialize(
        change_log.squash_changes(_read_change_log(spark, data_dir), *period), output
    )


def expire_change_log(
    spark: SparkSession, data_dir: str, horizon: str = "2025-10-01"
) -> DataFrame:
    """Return the changes retained after expiry to reconstruct states from ``horizon`` onward."""
    cutoff_time = datetime.fromisoformat(horizon)
    retained_log = VersionedFolder(spark, scratch_folder(spark, "change_log"))
    maintenance.expire_change_log(
        _read_change_log(spark, data_dir), retained_log, cutoff_time
    )
    reason = when(col(CHANGED_AT) >= instant(cutoff_time), "recent").otherwise(
        "baseline"
    )
    return retained_log.read(CHANGE_LOG_SCHEMA).select(
        CHANGE_ID, KEY, reason.alias("reason")
    )


def change_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily change volume, its weekly average and the number of live studies."""
    return activity.change_trend(_read_change_log(spark, data_dir))


def most_changed_studies(
    spark: SparkSession, data_dir: str, per_month: int = 10
) -> DataFrame:
    """Return the most frequently updated studies for each month."""
    return activity.most_changed_studies(_read_change_log(spark, data_dir), per_month)


def approx_changed_studies(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Estimate each day's distinct count of changed studies over a trailing window of ``days``."""
    return activity.approx_changed_studies(_read_change_log(spark, data_dir), days)


def approx_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly size quantiles of the written components."""
    return activity.approx_component_sizes(_read_change_log(spark, data_dir))


def changed_field_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the core fields by how often updates change them."""
    return edits.changed_field_ranking(_read_change_log(spark, data_dir))


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that only revert the previous update."""
    return edits.find_reverted_changes(_read_change_log(spark, data_dir))


def reinstated_studies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find studies that were deleted and later reinserted."""
    return edits.find_reinstated_studies(_read_change_log(spark, data_dir))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recruitment status transitions and the time spent in each status."""
    return edits.compute_status_transitions(_read_change_log(spark, data_dir))


def predict_core_change(
    spark: SparkSession,
    data_dir: str,
    cutoff: str = "2025-10-01",
    model_path: str | None = None,
) -> DataFrame:
    """Predict each live study's probability of a core amendment within 90 days of the cutoff.

    An existing model at ``model_path`` is reused as is; otherwise one is trained and saved there.
    """
    log_df = _read_change_log(spark, data_dir)
    cutoff_time = datetime.fromisoformat(cutoff)
    model = load_or_train(
        spark, model_path, lambda: amendments.train_amendment_model(log_df, cutoff_time)
    )
    return amendments.score_amendments(model, log_df, cutoff_time)


def _read_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "change_log")
