"""Replicate both stored tables from a change stream that may have out-of-order or duplicate rows.

Each replica table keeps the latest event per study, ordered by (timestamp, change ID). Deletes are
retained as tombstones, so a late-arriving older change can neither overwrite a newer one nor restore
a deleted study. Selecting the latest event is a max aggregation, which is commutative, associative
and idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from studymirror.functions.changes import is_operation
from studymirror.operators.change_log import extract_component_events
from studymirror.operators.keys import greatest_per_key
from studymirror.operators.merge import union_components
from studymirror.runtime import run_concurrently
from studymirror.schema import (
    CHANGE_ID,
    CHANGE_LOG_SCHEMA,
    CHANGED_AT,
    COMPONENT,
    COMPONENTS,
    DELETE,
    KEY,
    OPERATION,
    PAYLOAD,
    STAMP,
    Component,
)
from studymirror.sources.versioned import VersionedFolder
from studymirror.streaming.runner import (
    is_batch_committed,
    needs_compaction,
    start_foreach_batch,
)

EVENT_SCHEMA = (
    f"{KEY} string, {CHANGED_AT} timestamp_ntz, {CHANGE_ID} bigint, {OPERATION} string, "
    f"{STAMP} string, {PAYLOAD} string"
)


class Replica:
    """A replica directory with two component tables and a quarantine table for null-key rows."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.tables = {
            component: VersionedFolder(spark, f"{path}/{component.table}")
            for component in COMPONENTS
        }
        self.quarantine = VersionedFolder(spark, f"{path}/quarantine")

    def rows(self) -> DataFrame:
        """Return each non-deleted component with its payload and the change that last wrote it."""

        def read_active_rows(component: Component) -> DataFrame:
            events_df = self.tables[component].read(EVENT_SCHEMA)
            if len(self.tables[component].current_folders()) > 1:
                events_df = greatest_per_key(events_df)
            return events_df.filter(~is_operation(DELETE)).select(
                KEY, PAYLOAD, CHANGE_ID, STAMP
            )

        return union_components(read_active_rows)

    def quarantined(self) -> DataFrame:
        """Return the change rows quarantined for having a null study ID."""
        return self.quarantine.read(CHANGE_LOG_SCHEMA)

    def merge_batch(self, changes_df: DataFrame, batch_id: int) -> None:
        """Merge change rows into each table that has not committed this batch yet."""
        writers = {
            table: partial(self._merge, component)
            for component, table in self.tables.items()
        }
        writers[self.quarantine] = self._set_aside
        pending = (
            writer
            for table, writer in writers.items()
            if not is_batch_committed(table, batch_id)
        )
        run_concurrently(
            self.spark, *(partial(writer, changes_df, batch_id) for writer in pending)
        )

    def _set_aside(self, changes_df: DataFrame, batch_id: int) -> None:
        self.quarantine.publish(
            changes_df.filter(col(KEY).isNull()), append=True, batch_id=batch_id
        )

    def _merge(
        self, component: Component, changes_df: DataFrame, batch_id: int
    ) -> None:
        """Append the batch's latest event per key, or rewrite the table if compaction is due."""
        table = self.tables[component]
        events_df = extract_component_events(changes_df, components=[component]).drop(
            COMPONENT
        )
        should_compact = needs_compaction(table, EVENT_SCHEMA)
        if should_compact:
            events_df = events_df.unionByName(table.read(EVENT_SCHEMA))
        table.publish(
            greatest_per_key(events_df), append=not should_compact, batch_id=batch_id
        )


def start_replica(
    changes_df: DataFrame, replica: Replica, every: str | None = None
) -> StreamingQuery:
    """Start a query that merges change-log rows into ``replica``. Late data is never dropped."""
    return start_foreach_batch(changes_df, replica.merge_batch, replica.path, every)
