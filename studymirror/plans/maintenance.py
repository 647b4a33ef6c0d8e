"""Mirror maintenance: normalization, compaction, change log retention and derived counts."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    when,
)

from studymirror.analytics.terms import compute_term_count_deltas, term_counts
from studymirror.errors import VerificationError
from studymirror.operators.change_log import filter_unexpired_changes
from studymirror.operators.components import find_unnormalized_documents
from studymirror.operators.merge import build_component_feed, union_components
from studymirror.plans.mirror import Mirror
from studymirror.runtime import run_concurrently
from studymirror.schema import CHANGE_ID, COMPONENT, DERIVED, KEY, UPSERT, Component
from studymirror.sources.change_sets import ChangeSet
from studymirror.sources.scratch import materialize
from studymirror.sources.stored import StoredTable
from studymirror.sources.tables import (
    TARGET_FILE_BYTES,
    estimate_file_count,
    fingerprint,
    write_table,
)
from studymirror.sources.versioned import NO_COMMIT, Commit, VersionedFolder

TERM_COUNTS_SCHEMA = "code string, studies_before bigint, studies_after bigint"


def renormalize(mirror: Mirror) -> DataFrame:
    """Rewrite stored documents that predate normalization, so that they stop showing as changes.

    Returns the rewritten rows. They keep their version, as their content is the same. Stored rows
    with a null or duplicate id are quarantined first.
    """

    def find_unnormalized(component: Component) -> DataFrame:
        return find_unnormalized_documents(
            mirror.tables[component].rows(), component, mirror.layout
        )

    def rewrite(component: Component) -> None:
        feed = rewrites.filter(col(COMPONENT) == component.name).withColumn(
            "operation", lit(UPSERT)
        )
        if not feed.isEmpty():
            commit = mirror.tables[component].stage_merge(feed)
            commit(maintenance="renormalize")

    materialize_rewrites = partial(materialize, union_components(find_unnormalized))
    rewrites, _ = run_concurrently(
        mirror.spark, materialize_rewrites, partial(mirror.set_aside, {})
    )
    run_concurrently(
        mirror.spark, *(partial(rewrite, component) for component in mirror.tables)
    )
    return rewrites


def compact(table: StoredTable, target_file_bytes: int = TARGET_FILE_BYTES) -> Commit:
    """Rewrite all rows of a table into evenly sized files, sorted by id and text with nulls last.

    The files' id ranges do not overlap, so a lookup opens one file. The exception is a hot id with
    more rows than a file should hold, which spans adjacent files. The new version is committed only
    if its row count matches the old one.

    The output is range partitioned rather than bucketed, so the next diff shuffles the table's
    digests and the next merge shuffles its rows.
    """
    base_commit = table.versions.latest()
    folder = table.new_folder()
    df = table.raw_rows(base_commit)
    text_column = table.component.column
    expected_count = df.count()
    num_files = estimate_file_count(df, target_file_bytes)

    # Safe to broadcast: fewer than ``num_files`` ids can each exceed one file's share of the rows.
    key_counts = df.groupBy(col(KEY).alias("huge_id")).count()
    hot_keys = broadcast(
        key_counts.filter(col("count") > max(expected_count / num_files, 1))
    )
    flagged_df = df.withColumn("ticket", monotonically_increasing_id()).join(
        hot_keys, col(KEY).eqNullSafe(col("huge_id")), "left"
    )
    tiebreakers = (
        when(col("count").isNotNull(), col(name)) for name in (text_column, "ticket")
    )
    partitioned_df = flagged_df.repartitionByRange(
        num_files, *map(asc_nulls_last, (KEY, *tiebreakers))
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        *map(asc_nulls_last, (KEY, text_column))
    )

    written_count = write_table(sorted_df.select(*df.columns), folder).count()
    if written_count != expected_count:
        raise VerificationError(
            f"Compaction wrote {written_count} of {expected_count} rows"
        )
    settled = base_commit.properties.get("settled", False)
    return table.commit(
        folder, after=base_commit, settled=settled, maintenance="compact"
    )


def read_in_file_order(table: StoredTable) -> DataFrame:
    """Return a table's rows with their 1-based ``position`` across its numbered files."""
    file_number = regexp_extract("_metadata.file_name", r"part-([0-9]+)", 1).cast(
        "long"
    )
    df = table.versions.read(table.schema)
    indexed_df = df.select("*", file_number.alias("file"), "_metadata.row_index")
    # Only one row per file is windowed and broadcast.
    rows_before = F.sum("count").over(Window.orderBy("file")) - col("count")
    offsets = (
        indexed_df.groupBy("file")
        .count()
        .select("file", rows_before.alias("rows_before"))
    )
    position = (col("rows_before") + col("row_index") + 1).alias("position")
    return indexed_df.join(broadcast(offsets), "file").select(position, *df.columns)


def expire_change_log(
    change_log: DataFrame, kept: VersionedFolder, horizon: datetime
) -> Commit:
    """Publish to ``kept`` only the changes needed to reconstruct any state from ``horizon`` on.

    Nothing is written if the last run had the same horizon and the same changes.
    """
    provenance = {
        "horizon": horizon.isoformat(),
        "changes": fingerprint(change_log.select(CHANGE_ID)),
    }
    if kept.latest().properties == provenance:
        return kept.latest()
    return kept.publish(filter_unexpired_changes(change_log, horizon), **provenance)


def refresh_term_counts(
    counts: VersionedFolder, derived: DataFrame, changes: ChangeSet
) -> Commit:
    """Incrementally update the study count per condition term from the ids in a change set.

    ``derived`` is the stored table before the change set. It is counted in full only on the first
    run. A change set that has already been counted is skipped.
    """
    if counts.latest() is NO_COMMIT:
        initial_counts = term_counts(derived).select("code", "studies", "studies")
        counts.publish(
            initial_counts.toDF("code", "studies_before", "studies_after"),
            after=NO_COMMIT,
        )
    base_commit = counts.latest()
    if any(
        commit.properties.get("change_set") == changes.identity
        for commit in counts.history()
    ):
        return base_commit

    feed = build_component_feed(changes.upserts, changes.deletions, DERIVED)
    old_count = col("studies_after")
    new_count = col("studies_after") + col("change")
    updated_counts = (
        counts.read(TERM_COUNTS_SCHEMA)
        .filter(old_count > 0)
        .join(compute_term_count_deltas(derived, feed), "code", "full")
        .fillna(0)
        .select(
            "code", old_count.alias("studies_before"), new_count.alias("studies_after")
        )
    )
    return counts.publish(
        updated_counts, after=base_commit, change_set=changes.identity
    )
