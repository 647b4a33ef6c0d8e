"""Emit inserts and updates from a stream of documents, without waiting for complete downloads.

The state is two digests per study, stored in a table alongside the output. Each download contains
nearly every study, so joining a batch with that table is far cheaper than calling a Python state
function per study. A study missing from a batch may still exist, so no deletes are emitted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lead, lit, row_number, when
from pyspark.sql.streaming import StreamingQuery

from studymirror.functions.columns import digest
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.components import with_components
from studymirror.operators.downloads import (
    matches_previous_row,
    download_window,
    deduplicate_per_download,
)
from studymirror.operators.keys import greatest_per_key, bloom_prefilter
from studymirror.runtime import cached
from studymirror.schema import (
    COMPONENTS,
    CORE,
    DERIVED,
    DOWNLOAD,
    INSERT,
    KEY,
    OPERATION,
    UPDATE,
)
from studymirror.sources.versioned import VersionedFolder
from studymirror.streaming.runner import (
    is_batch_committed,
    needs_compaction,
    start_foreach_batch,
)

DIGEST_STATE_SCHEMA = (
    f"{KEY} string, batch bigint, {CORE.digest} binary, {DERIVED.digest} binary"
)
CHANGES_SCHEMA = (
    f"{KEY} string, {DOWNLOAD} date, {OPERATION} string, "
    f"{CORE.changed} boolean, {DERIVED.changed} boolean"
)


class ChangeDetector:
    """Stores the detected changes and each study's latest digests under one folder."""

    def __init__(
        self, spark: SparkSession, path: str, layout: DocumentLayout = STUDY_LAYOUT
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.found = VersionedFolder(spark, f"{path}/changes")
        self.known = VersionedFolder(spark, f"{path}/known")

    def changes(self) -> DataFrame:
        """Return an insert for each study's first document and an update for each later change."""
        return self.found.read(CHANGES_SCHEMA)

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch's changes, then update the digest state.

        If the job fails between the two commits, the retried batch only commits the state.
        """
        if is_batch_committed(self.known, batch_id):
            return
        with cached(self._compare(batch_df)) as compared_df:
            has_changed = col(CORE.changed) | col(DERIVED.changed)
            changes_df = compared_df.filter(
                col(DOWNLOAD).isNotNull() & has_changed
            ).select(KEY, DOWNLOAD, OPERATION, CORE.changed, DERIVED.changed)
            if not is_batch_committed(self.found, batch_id):
                self.found.publish(changes_df, append=True, batch_id=batch_id)
            self._remember(
                compared_df.filter(col(DOWNLOAD).isNotNull() & has_changed), batch_id
            )

    def _remember(self, changed_df: DataFrame, batch_id: int) -> None:
        """Append the latest digests of changed studies to the state, compacting it when needed."""
        latest_df = greatest_per_key(
            changed_df.select(KEY, DOWNLOAD, CORE.digest, DERIVED.digest)
        )
        state_df = latest_df.select(
            KEY, lit(batch_id).cast("long").alias("batch"), *latest_df.columns[2:]
        )
        should_compact = needs_compaction(self.known, DIGEST_STATE_SCHEMA)
        if should_compact:
            state_df = greatest_per_key(
                state_df.union(self.known.read(DIGEST_STATE_SCHEMA))
            )
        self.known.publish(state_df, append=not should_compact, batch_id=batch_id)

    def _compare(self, batch_df: DataFrame) -> DataFrame:
        """Compare each document with its study's previous digests. State rows have a null date."""
        digests = {
            component.digest: digest(component.column) for component in COMPONENTS
        }
        incoming_df = deduplicate_per_download(
            batch_df, partial(with_components, layout=self.layout), **digests
        )
        state_df = greatest_per_key(
            bloom_prefilter(self.known.read(DIGEST_STATE_SCHEMA), batch_df.select(KEY))
        )
        combined_df = incoming_df.unionByName(
            state_df.drop("batch"), allowMissingColumns=True
        )
        study_window = download_window(KEY)
        is_first = row_number().over(study_window) == 1
        return combined_df.withColumns(
            {
                OPERATION: when(is_first, INSERT).otherwise(UPDATE),
                **{
                    c.changed: is_first | ~matches_previous_row(study_window, c.digest)
                    for c in COMPONENTS
                },
                "is_latest": lead(KEY).over(study_window).isNull(),
            }
        )


def start_change_detection(
    documents_df: DataFrame, detector: ChangeDetector, every: str | None = None
) -> StreamingQuery:
    """Start change detection on a stream in which each study's documents arrive in date order."""
    return start_foreach_batch(documents_df, detector.take_batch, detector.path, every)
