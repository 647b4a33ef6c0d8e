"""Daily and monthly change volume metrics for the registry.

Unpartitioned windows run only after the change log is aggregated to one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    lag,
    lead,
    lit,
    max_by,
    octet_length,
    percentile_approx,
    posexplode,
    row_number,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from studymirror.functions.changes import is_operation, names, writes
from studymirror.functions.columns import truncate_to_month, record, explode_records
from studymirror.operators.profile import SKETCH_BITS
from studymirror.operators.sequences import deduplicate_changes
from studymirror.schema import (
    CHANGE_ID,
    CHANGED_AT,
    COMPONENT,
    COMPONENTS,
    CORE,
    DELETE,
    INSERT,
    KEY,
    UPDATE,
)

DAY_COLUMN = "change_date"
MONTH_COLUMN = "change_month"

SIZE_QUANTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def change_day() -> Column:
    """Return the date on which a change took effect."""
    return col(CHANGED_AT).cast("date").alias(DAY_COLUMN)


def change_trend(change_log: DataFrame) -> DataFrame:
    """Return daily change counts, their 7-day moving average and the number of live studies.

    The result covers every day from the first change to the last.
    """
    change_flags = {
        "inserts": is_operation(INSERT),
        "updates": is_operation(UPDATE),
        "deletions": is_operation(DELETE),
        **{f"{component.name}_upserts": writes(component) for component in COMPONENTS},
    }
    is_live = max_by(~col("deletions"), struct(CHANGED_AT, CHANGE_ID))
    study_days = (
        deduplicate_changes(
            change_log, *(flag.alias(name) for name, flag in change_flags.items())
        )
        .groupBy(KEY, change_day())
        .agg(
            is_live.cast("long").alias("live"),
            *(count_if(name).alias(name) for name in change_flags),
        )
    )
    # Each study has at most one row per day here, regardless of how many changes it has.
    live_delta = col("live") - lag("live", default=0).over(
        Window.partitionBy(KEY).orderBy(DAY_COLUMN)
    )
    metric_columns = ["arrivals", *change_flags]
    daily_totals = (
        study_days.withColumn("arrivals", live_delta)
        .groupBy(DAY_COLUMN)
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
    )

    date_window = Window.orderBy(DAY_COLUMN)
    total_changes = col("inserts") + col("updates") + col("deletions")
    return _fill_missing_days(daily_totals, metric_columns).select(
        DAY_COLUMN,
        *change_flags,
        avg(total_changes).over(date_window.rowsBetween(-6, 0)).alias("week_average"),
        F.sum("arrivals").over(date_window).alias("live_studies"),
    )


def most_changed_studies(change_log: DataFrame, per_month: int = 10) -> DataFrame:
    """Return the most frequently updated studies per month, breaking ties by ascending id."""
    rank_window = Window.partitionBy(MONTH_COLUMN).orderBy(desc("updates"), KEY)
    # Spark applies the limit per task before the window's shuffle, so a full month of rows is
    # never shuffled into one partition.
    return (
        deduplicate_changes(
            change_log.filter(is_operation(UPDATE)), names(CORE).alias("names_core")
        )
        .groupBy(truncate_to_month(CHANGED_AT).alias(MONTH_COLUMN), KEY)
        .agg(count("*").alias("updates"), count_if("names_core").alias("core_updates"))
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= per_month)
        .select(MONTH_COLUMN, "position", KEY, "updates", "core_updates")
    )


def approx_changed_studies(change_log: DataFrame, days: int = 30) -> DataFrame:
    """Return change counts and approximate distinct study counts over the trailing ``days`` days.

    The result has one row per day with a change. Each window merges daily theta sketches, so the
    log is aggregated once rather than once per window.
    """
    daily_stats = (
        deduplicate_changes(change_log)
        .groupBy(change_day())
        .agg(
            count("*").alias("changes"),
            theta_sketch_agg(xxhash64(KEY), SKETCH_BITS).alias("sketch"),
        )
    )
    rolling_window = Window.orderBy(unix_date(DAY_COLUMN)).rangeBetween(1 - days, 0)
    merged_sketch = theta_union_agg("sketch", SKETCH_BITS).over(rolling_window)
    return daily_stats.select(
        DAY_COLUMN,
        F.sum("changes").over(rolling_window).alias("changes"),
        theta_sketch_estimate(merged_sketch).alias("studies"),
    )


def approx_component_sizes(change_log: DataFrame) -> DataFrame:
    """Return the count, sum, max and quantiles of written payload sizes by month and component."""
    sizes = (when(writes(c), octet_length(c.column)).alias(c.name) for c in COMPONENTS)
    size_structs = (
        record(component=lit(c.name), size=col(c.name).cast("long")) for c in COMPONENTS
    )
    quantiles = percentile_approx(
        "size", list(SIZE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        change_log.select(
            CHANGE_ID, truncate_to_month(CHANGED_AT).alias(MONTH_COLUMN), *sizes
        )
        .distinct()
        .select(MONTH_COLUMN, explode_records(size_structs))
        .filter(col("size").isNotNull())
        .groupBy(MONTH_COLUMN, COMPONENT)
        .agg(
            count("*").alias("writes"),
            F.sum("size").alias("total_bytes"),
            F.max("size").alias("max_bytes"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SIZE_QUANTILES)
            ),
        )
    )


def _fill_missing_days(daily_totals: DataFrame, metric_columns: list[str]) -> DataFrame:
    """Fill gaps in the date range with zero-valued rows."""
    gap_end = coalesce(
        date_sub(lead(DAY_COLUMN).over(Window.orderBy(DAY_COLUMN)), 1), DAY_COLUMN
    )
    filled = daily_totals.withColumn("until", gap_end).select(
        *metric_columns,
        posexplode(sequence(DAY_COLUMN, "until")).alias("days_later", DAY_COLUMN),
    )
    has_data = col("days_later") == 0
    return filled.select(
        DAY_COLUMN,
        *(when(has_data, col(c)).otherwise(0).alias(c) for c in metric_columns),
    )
