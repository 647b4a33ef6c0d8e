"""Change history analysis: field-level diffs, reverts, reinstatements and status transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    floor,
    inline,
    rank,
    struct,
    when,
)

from studymirror.functions.changes import is_operation
from studymirror.functions.columns import digest, seconds_between
from studymirror.functions.json_trees import diff_leaves
from studymirror.functions.json_values import PARSED_COLUMN, text_at, with_parsed
from studymirror.layout import STATUS_PATH
from studymirror.operators.change_log import extract_component_events
from studymirror.operators.keys import greatest_per_key, drop_null_keys, bloom_prefilter
from studymirror.operators.sequences import (
    Lag,
    deduplicate_changes,
    slice_number,
    with_earlier,
)
from studymirror.operators.skew import with_shuffle_hint
from studymirror.runtime import repartition_small_input
from studymirror.schema import (
    CHANGE_ID,
    CHANGED_AT,
    COMPONENT,
    CORE,
    DELETE,
    KEY,
    OPERATION,
    PAYLOAD,
    STAMP,
    UPDATE,
)
from studymirror.sources.scratch import materialize

SECONDS_PER_DAY = 86_400


def changed_field_ranking(change_log: DataFrame) -> DataFrame:
    """Rank core fields by how many updates modified them relative to the study's previous change.

    Consecutive changes are compared by hash. Payloads are fetched only for the pairs that differ.
    """
    changes = deduplicate_changes(
        change_log, OPERATION, digest(CORE.column).alias("core")
    )
    changes = changes.withColumn("change", struct(CHANGE_ID, "core"))
    pairs = (
        with_earlier(changes, slice_number(change_log), previous=Lag("change"))
        .filter(is_operation(UPDATE) & (col("core") != col("previous.core")))
        .select(
            KEY,
            col("previous.change_id").alias("old_id"),
            col(CHANGE_ID).alias("new_id"),
        )
    )
    lookup_keys = materialize(
        pairs.withColumn(CHANGE_ID, explode(array("old_id", "new_id")))
    )
    payloads = bloom_prefilter(
        drop_null_keys(change_log).select(CHANGE_ID, CORE.column),
        lookup_keys.select(CHANGE_ID),
    )
    payload = col(CORE.column)
    is_new = col(CHANGE_ID) == col("new_id")
    pairs = (
        lookup_keys.join(
            with_shuffle_hint(greatest_per_key(payloads, [CHANGE_ID])), CHANGE_ID
        )
        .groupBy("new_id", KEY)
        .agg(
            F.max(when(~is_new, payload)).alias("old"),
            F.max(when(is_new, payload)).alias("new"),
        )
    )

    field_diffs = repartition_small_input(pairs).select(
        KEY, inline(diff_leaves(col("old"), col("new")))
    )
    field_counts = field_diffs.groupBy("path").agg(
        count("*").alias("changes"), count_distinct(KEY).alias("studies")
    )
    # The unpartitioned window processes only one row per field in the document schema.
    return field_counts.withColumn(
        "position", rank().over(Window.orderBy(desc("changes")))
    )


def find_reverted_changes(change_log: DataFrame) -> DataFrame:
    """Find updates that revert a component to its value before the previous change."""
    payload_hash = when(~is_operation(DELETE), col(PAYLOAD)).alias("text")
    events = extract_component_events(change_log, digest).drop(STAMP).distinct()
    lagged_events = with_earlier(
        events.withColumn("event", struct(CHANGE_ID, CHANGED_AT, payload_hash)).drop(
            PAYLOAD
        ),
        slice_number(change_log),
        by=[COMPONENT, KEY],
        undone=Lag("event"),
        restored=Lag("event", steps=2),
    )
    current_hash = col("event.text")
    is_revert = (
        is_operation(UPDATE)
        & (current_hash == col("restored.text"))
        & (current_hash != col("undone.text"))
    )
    elapsed = seconds_between(col("undone.changed_at"), col(CHANGED_AT))
    return lagged_events.filter(is_revert).select(
        CHANGE_ID,
        COMPONENT,
        KEY,
        col("undone.change_id").alias("undone_change_id"),
        floor(elapsed).cast("long").alias("seconds_between"),
    )


def find_reinstated_studies(change_log: DataFrame) -> DataFrame:
    """Find changes that reinstate a deleted study, and flag whether its core is unchanged."""
    changes = deduplicate_changes(
        change_log, OPERATION, digest(CORE.column).alias("core")
    ).withColumns(
        {
            "change": struct(CHANGE_ID, CHANGED_AT, OPERATION),
            "alive": when(~is_operation(DELETE), struct("core")),
        }
    )
    lagged_changes = with_earlier(
        changes,
        slice_number(change_log),
        previous=Lag("change"),
        last_alive=Lag("alive"),
    )
    is_reinstated = ~is_operation(DELETE) & (col("previous.operation_type") == DELETE)
    days_absent = datediff(
        col(CHANGED_AT).cast("date"), col("previous.changed_at").cast("date")
    )
    return lagged_changes.filter(is_reinstated).select(
        CHANGE_ID,
        KEY,
        col("previous.change_id").alias("delete_change_id"),
        days_absent.alias("days_absent"),
        (col("core") == col("last_alive.core")).alias("same_core"),
    )


def compute_status_transitions(
    change_log: DataFrame, status_path: str = STATUS_PATH
) -> DataFrame:
    """Count recruitment status transitions, with the mean days spent in the previous status."""
    upserts = drop_null_keys(change_log).filter(~is_operation(DELETE))
    parsed_upserts = with_parsed(repartition_small_input(upserts), CORE.column)
    status = col("status")
    slice_id = slice_number(change_log)
    statuses = deduplicate_changes(
        parsed_upserts, text_at(PARSED_COLUMN, status_path).alias("status")
    )
    status_changes = (
        with_earlier(
            statuses.filter(status.isNotNull()), slice_id, from_status=Lag("status")
        )
        .filter(~status.eqNullSafe(col("from_status")))
        .transform(with_earlier, slice_id, since=Lag(CHANGED_AT))
    )
    duration = seconds_between(col("since"), col(CHANGED_AT))
    return (
        status_changes.filter(col("from_status").isNotNull())
        .groupBy("from_status", status.alias("to_status"))
        .agg(
            count("*").alias("transitions"),
            count_distinct(KEY).alias("studies"),
            (F.sum(duration).cast("double") / count("*") / SECONDS_PER_DAY).alias(
                "mean_days"
            ),
        )
    )
