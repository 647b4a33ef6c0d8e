"""Roll back change sets and simulate failures to verify crash recovery."""

from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from studymirror.errors import (
    CommitConflictError,
    MirrorError,
    MissingInputError,
    VerificationError,
)
from studymirror.operators.merge import (
    build_component_feed,
    union_components,
    build_inverse_feed,
)
from studymirror.operators.reports import COUNT_LABELS
from studymirror.plans.mirror import Mirror
from studymirror.plans.sync import apply_change_set, diff_snapshot, split_snapshot
from studymirror.runtime import run_concurrently
from studymirror.schema import COMPONENT, DERIVED, KEY, PAYLOAD, STAMP, Component
from studymirror.sources.change_sets import ChangeSet
from studymirror.sources.scratch import temporary_folder
from studymirror.sources.splits import ValidatedSnapshot
from studymirror.sources.tables import fingerprint

INVERSE_SCHEMA = f"{COMPONENT} string, {KEY} string, operation string, {PAYLOAD} string, {STAMP} string"


class SimulatedCrash(MirrorError):
    """Raised to simulate a crash between the core and derived commits."""


def apply_reversibly(mirror: Mirror, changes: ChangeSet) -> DataFrame:
    """Save a change set's inverse for ``roll_back``, apply the changes and return the inverse.

    A retry reuses the saved inverse, since the first attempt may already have committed a table.
    """

    def build_inverse(part: Component) -> DataFrame:
        feed_df = build_component_feed(changes.upserts, changes.deletions, part)
        return build_inverse_feed(mirror.tables[part].raw_rows(), feed_df, part)

    saved_change_set_id = mirror.undo.latest().properties.get("change_set")
    if saved_change_set_id != changes.identity or _has_conflicting_commits(mirror):
        base_versions = {
            part.name: table.versions.latest().number
            for part, table in mirror.tables.items()
        }
        mirror.undo.publish(
            union_components(build_inverse),
            change_set=changes.identity,
            bases=base_versions,
        )
    apply_change_set(mirror, changes)
    return mirror.undo.read(INVERSE_SCHEMA)


def roll_back(mirror: Mirror) -> list[Component]:
    """Roll back the last change set passed to ``apply_reversibly``; return the restored components.

    Raises ``CommitConflictError`` if either table has since received an unrelated commit. A retry
    skips tables that have already been restored.
    """
    change_set_id = mirror.undo.latest().properties.get("change_set")
    if change_set_id is None:
        raise MissingInputError("No change set has been applied reversibly")
    if _has_conflicting_commits(mirror):
        raise CommitConflictError(
            "The tables have changed since; a rollback would lose that work"
        )
    inverse_df = mirror.undo.read(INVERSE_SCHEMA)
    to_restore = [
        part
        for part, table in mirror.tables.items()
        if table.last_change_set() == change_set_id
    ]
    merge_tasks = (
        partial(
            mirror.tables[part].stage_merge,
            inverse_df.filter(col(COMPONENT) == part.name),
        )
        for part in to_restore
    )
    for commit in run_concurrently(mirror.spark, *merge_tasks):
        commit(undoes=change_set_id)
    return to_restore


def verify_rollback(mirror: Mirror, changes: ChangeSet) -> DataFrame:
    """Apply and roll back a change set, verify the tables are restored and return the inverse."""

    def compute_fingerprints() -> list[str]:
        return run_concurrently(
            mirror.spark, *(partial(fingerprint, df) for df in mirror.rows())
        )

    original_fingerprints = compute_fingerprints()
    inverse_df = apply_reversibly(mirror, changes)
    roll_back(mirror)
    if compute_fingerprints() != original_fingerprints:
        raise VerificationError(
            "The inverse change set did not restore the stored tables"
        )
    return inverse_df


def simulate_interrupted_sync(mirror: Mirror, snapshot: DataFrame) -> DataFrame:
    """Sync three times, interrupting the first run between its commits, and report on each run.

    The second run should complete the sync and the third should be a no-op. Returns one row per run
    and table, with the change counts, whether the table was committed, and its resulting row count.

    The snapshot is split and written to disk once. Each run reopens both the snapshot and the
    mirror and performs a full diff.
    """

    def crash_before_derived(part: Component) -> None:
        if part == DERIVED:
            raise SimulatedCrash

    def run_sync(run_number: int, split_path: str) -> DataFrame:
        run_mirror = Mirror(mirror.spark, mirror.path, mirror.layout)
        changes = diff_snapshot(
            run_mirror, ValidatedSnapshot.read(mirror.spark, split_path)
        )
        with suppress(SimulatedCrash):
            apply_change_set(
                run_mirror, changes, crash_before_derived if run_number == 1 else None
            )
        summary_df = union_components(partial(_summarize_run, run_mirror, changes))
        return summary_df.select(lit(run_number).alias("run_number"), "*")

    with temporary_folder(mirror.spark) as temp_dir:
        split_snapshot(mirror, snapshot, temp_dir)
        return reduce(
            DataFrame.union,
            (run_sync(run_number, temp_dir) for run_number in (1, 2, 3)),
        )


def _has_conflicting_commits(mirror: Mirror) -> bool:
    """Check for commits since the saved inverse that neither apply nor roll back its change set."""
    undo_info = mirror.undo.latest().properties
    return any(
        undo_info["change_set"]
        not in (commit.properties.get(name) for name in ("change_set", "undoes"))
        for part, table in mirror.tables.items()
        for commit in table.versions.history(first=undo_info["bases"][part.name] + 1)
    )


def _summarize_run(mirror: Mirror, changes: ChangeSet, part: Component) -> DataFrame:
    """Summarize one table after a run, reusing the diff's counts of the persisted change set."""
    table = mirror.tables[part]
    count_rows = mirror.change_sets.latest().properties["change_counts"]
    counts = {row["type"]: lit(row["count"]).cast("long") for row in count_rows}
    return table.rows().agg(
        counts[COUNT_LABELS[part.name]].alias("upserts"),
        counts[COUNT_LABELS["deletions"]].alias("deletions"),
        lit(table.last_change_set() == changes.identity).alias("written"),
        count("*").alias("total_records"),
    )
