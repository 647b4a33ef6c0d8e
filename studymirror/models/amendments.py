"""Predict which studies will have their core amended soon, so they can be refetched first.

Training examples use point-in-time features as of one and two horizons before the cutoff, labelled
by whether an amendment followed. No data at or after the cutoff leaks into training.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    floor,
    get_json_object,
    lit,
    log2,
    pmod,
    struct,
    when,
)

from studymirror.functions.changes import is_operation, names
from studymirror.functions.columns import instant
from studymirror.layout import STATUS_PATH
from studymirror.models.saved import strip_training_summary
from studymirror.operators.sequences import deduplicate_changes
from studymirror.runtime import cached
from studymirror.schema import CHANGE_ID, CHANGED_AT, CORE, DELETE, KEY, UPDATE

PREDICTION_HORIZON = timedelta(days=90)

# All features are bucketed, which bounds the number of combinations regardless of log size.
FEATURES = ["status_slot", "pace", "quiet_time"]
STATUS_HASH_BUCKETS = 1024


def train_amendment_model(
    log: DataFrame, cutoff: datetime, horizon: timedelta = PREDICTION_HORIZON
) -> PipelineModel:
    """Fit a logistic regression on recruitment status, amendment rate and amendment recency.

    Examples are aggregated into a count per combination of features and label. Using the counts as
    weights is equivalent to fitting the individual examples, needs no further pass over the log,
    and gives the same model however the log is partitioned.
    """
    training_log = log.filter(col(CHANGED_AT) < instant(cutoff))
    examples = build_study_features(
        training_log, [cutoff - horizon, cutoff - 2 * horizon], horizon
    )
    counts = examples.groupBy(
        *FEATURES, col("changed").cast("long").alias("label")
    ).count()
    # A pseudocount of one per class keeps the fit well defined for a short or empty log.
    pseudocounts = log.sparkSession.range(2).select(
        *(lit(0) for _ in FEATURES), "id", lit(1)
    )
    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=["status_slot"],
        outputCol="features",
        numFeatures=4 * STATUS_HASH_BUCKETS,
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    )
    # The row count is bounded, so use one sorted partition for a deterministic summation order.
    training_df = (
        counts.union(pseudocounts).repartition(1).sortWithinPartitions(*counts.columns)
    )
    with cached(training_df):
        return strip_training_summary(
            log.sparkSession, Pipeline(stages=[hasher, regression]).fit(training_df)
        )


def score_amendments(
    model: PipelineModel,
    log: DataFrame,
    cutoff: datetime,
    horizon: timedelta = PREDICTION_HORIZON,
) -> DataFrame:
    """Return the amendment ``probability`` for each study that is live at ``cutoff``.

    ``changed`` is true if the available log records an amendment within the horizon.
    """
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return model.transform(build_study_features(log, [cutoff], horizon)).select(
        KEY, "changed", probability
    )


def build_study_features(
    log: DataFrame, as_of_times: Sequence[datetime], horizon: timedelta
) -> DataFrame:
    """Build features and the ``changed`` label for each study live just before each as-of time."""
    changes = deduplicate_changes(
        log,
        (~is_operation(DELETE)).alias("live"),
        (is_operation(UPDATE) & names(CORE)).alias("amends"),
        get_json_object(CORE.column, f"$.{STATUS_PATH}").alias("status"),
    ).withColumn("moment", explode(array(*map(instant, as_of_times))))

    changed_at = col(CHANGED_AT)
    as_of = col("moment")
    is_amendment = col("amends")
    is_past = changed_at < as_of
    studies = changes.groupBy(KEY, "moment").agg(
        F.max(when(is_past, struct(CHANGED_AT, CHANGE_ID, "live", "status"))).alias(
            "last"
        ),
        F.min(changed_at).alias("first_seen"),
        F.max(when(is_past & is_amendment, changed_at)).alias("last_amended"),
        count_if(is_past & is_amendment).alias("amendments"),
        bool_or(is_amendment & ~is_past & (changed_at < as_of + lit(horizon))).alias(
            "changed"
        ),
    )

    def horizons_since(start: Column) -> Column:
        return datediff(as_of.cast("date"), start.cast("date")) / horizon.days

    amendment_rate = (col("amendments") + 0.5) / (horizons_since(col("first_seen")) + 1)
    time_since_amendment = horizons_since(coalesce("last_amended", "first_seen")) + 0.25
    return studies.filter("last.live").select(
        KEY,
        pmod(F.hash("last.status"), lit(STATUS_HASH_BUCKETS)).alias("status_slot"),
        _quantized_log2(amendment_rate).alias("pace"),
        _quantized_log2(time_since_amendment).alias("quiet_time"),
        "changed",
    )


def _quantized_log2(value: Column) -> Column:
    """Return the base-2 logarithm, rounded down to a multiple of 0.25."""
    return floor(log2(value) * 4) / 4
