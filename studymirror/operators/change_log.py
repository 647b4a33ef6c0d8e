"""Replay a change log to compute point-in-time state, net changes over a period, and retention.

A DELETE removes both components of a study; any other change sets the components it lists. A
component's state is therefore its latest event, which can be computed as an aggregate. Map-side
partial aggregation means duplicate rows and skewed keys (such as one study making up a third of
the log) need no special handling.
"""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from studymirror.functions.changes import is_operation, names
from studymirror.functions.columns import digest, instant, record, explode_records
from studymirror.operators.keys import greatest_per_key, drop_null_keys, bloom_prefilter
from studymirror.operators.skew import with_shuffle_hint
from studymirror.schema import (
    CHANGE_ID,
    CHANGED_AT,
    COMPONENT,
    COMPONENTS,
    DELETE,
    INSERT,
    KEY,
    OPERATION,
    PAYLOAD,
    STAMP,
    UPDATE,
    Component,
)


def extract_component_events(
    change_log: DataFrame,
    build_payload: Callable[[str], Column] = col,
    components: Sequence[Component] = COMPONENTS,
) -> DataFrame:
    """Explode each change with a non-null key into one event per component it sets or deletes.

    ``build_payload`` maps the name of a component's text column to the event payload. Timestamp and
    change id directly follow the component and id columns, so the maximum row per key is the latest
    event.
    """

    def build_event(component: Component) -> Column:
        event = record(
            component=lit(component.name), payload=build_payload(component.column)
        )
        return when(is_operation(DELETE) | names(component), event)

    metadata_columns = (KEY, CHANGED_AT, CHANGE_ID, OPERATION, STAMP)
    events = drop_null_keys(change_log).select(
        *metadata_columns, explode_records(map(build_event, components))
    )
    return events.select(COMPONENT, *metadata_columns, PAYLOAD)


def get_latest_live_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each component and study, excluding deleted components."""
    return greatest_per_key(events, [COMPONENT, KEY]).filter(~is_operation(DELETE))


def state_as_of_version(change_log: DataFrame, version: str) -> DataFrame:
    """Reconstruct both stored tables as of the last change stamped ``version`` or earlier."""
    cutoff = (
        drop_null_keys(change_log)
        .filter(col(STAMP) <= version)
        .agg(F.max(CHANGED_AT))
        .first()[0]
    )
    # A literal cutoff enables predicate pushdown, so the Parquet reader can skip later files.
    changes_to_replay = change_log.filter(
        col(CHANGED_AT) <= instant(cutoff) if cutoff else lit(False)
    )
    return get_latest_live_events(extract_component_events(changes_to_replay)).select(
        COMPONENT, KEY, PAYLOAD, STAMP
    )


def squash_changes(change_log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the net changes between ``start`` (inclusive) and ``end`` (exclusive).

    Payloads from before ``start`` are only needed for comparison, so only their digests are shuffled.
    """
    is_before_start = col(CHANGED_AT) < instant(start)

    def build_payload(column: str) -> Column:
        return record(digest=digest(column), text=when(~is_before_start, col(column)))

    event = struct(
        CHANGED_AT, CHANGE_ID, (~is_operation(DELETE)).alias("present"), PAYLOAD
    )
    boundary_states = (
        extract_component_events(
            change_log.filter(col(CHANGED_AT) < instant(end)), build_payload
        )
        .groupBy(COMPONENT, KEY)
        .agg(
            F.max(when(is_before_start, event)).alias("old"), F.max(event).alias("new")
        )
    )
    was_present = col("old.present").eqNullSafe(True)
    is_present = col("new.present")
    has_changed = ~col("old.payload.digest").eqNullSafe(col("new.payload.digest"))
    operation = (
        when(is_present & ~was_present, INSERT)
        .when(was_present & ~is_present, DELETE)
        .when(is_present & has_changed, UPDATE)
    )
    new_text = when(is_present, col("new.payload.text"))
    net_changes = boundary_states.select(
        COMPONENT, KEY, operation.alias(OPERATION), new_text.alias(PAYLOAD)
    )
    return net_changes.filter(col(OPERATION).isNotNull())


def filter_unexpired_changes(
    change_log: DataFrame, retention_cutoff: datetime
) -> DataFrame:
    """Return the deduplicated changes needed to replay to any time from ``retention_cutoff`` on.

    Keeps all changes since the cutoff, plus the latest earlier change for each component still
    present at the cutoff. Those earlier changes are identified without reading payload columns.
    """
    is_recent = col(CHANGED_AT) >= instant(retention_cutoff)
    older_changes = drop_null_keys(change_log).filter(~is_recent)
    baseline_ids = get_latest_live_events(
        extract_component_events(older_changes, lambda _: lit(""))
    ).select(CHANGE_ID)
    baseline_changes = greatest_per_key(
        bloom_prefilter(older_changes, baseline_ids), [CHANGE_ID]
    ).join(with_shuffle_hint(baseline_ids), CHANGE_ID, "left_semi")
    return greatest_per_key(
        drop_null_keys(change_log).filter(is_recent), [CHANGE_ID]
    ).unionByName(baseline_changes)
