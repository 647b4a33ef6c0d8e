"""Diff a backlog of downloads in a single pass.

After a sync the stored tables match the download, so each download only needs to be compared with
the previous one, and the first with the stored tables. A single window partitioned by study compares
digests across all downloads. The JSON text is then fetched only for changed rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lag, lead, lit, when

from studymirror.functions.columns import digest
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.components import with_components
from studymirror.operators.diff import (
    as_deletions,
    as_upserts,
    require_text,
    compute_stored_digests,
)
from studymirror.operators.downloads import deduplicate_per_download
from studymirror.operators.keys import greatest_per_key, bloom_prefilter
from studymirror.operators.skew import with_shuffle_hint
from studymirror.runtime import repartition_small_input
from studymirror.schema import (
    COMPONENTS,
    CORE,
    DERIVED,
    DOCUMENT,
    DOWNLOAD,
    ENVELOPE,
    KEY,
    STAMP,
    Component,
)

STEP = "step"


def build_backlog_trace(
    history: DataFrame,
    steps: DataFrame,
    core: DataFrame,
    derived: DataFrame,
    layout: DocumentLayout = STUDY_LAYOUT,
) -> DataFrame:
    """Build a trace with one row per study and step it appears in. Step 0 is the stored state.

    Args:
        history: The downloaded documents.
        steps: One row per download to sync: its date, version stamp, envelopes and 1-based ``step``.
        core: The stored core rows, one per id.
        derived: The stored derived rows, one per id.
        layout: The document layout.

    Returns:
        The trace. Each component has a ``held`` (present) flag, a ``changed`` flag, and an ``until``
        column with the last step for which that version is valid. ``is_stored`` is true if the study
        is present in the previous step, and ``leaves`` is true if it is absent from the next.
    """
    columns = {
        component.digest: digest(require_text(component)) for component in COMPONENTS
    }
    columns |= {component.held: lit(True) for component in COMPONENTS}
    incoming = deduplicate_per_download(
        history, partial(with_components, layout=layout), **columns
    )
    incoming = incoming.join(broadcast(steps.select(DOWNLOAD, STEP, STAMP)), DOWNLOAD)
    baseline = compute_stored_digests(core, CORE).join(
        compute_stored_digests(derived, DERIVED), KEY, "full"
    )
    trace = incoming.unionByName(
        baseline.withColumn(STEP, lit(0)), allowMissingColumns=True
    )

    step = col(STEP)
    study_window = Window.partitionBy(KEY).orderBy(STEP)
    forward_window = study_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    is_stored = lag(step).over(study_window).eqNullSafe(step - 1)
    flags = {
        "is_stored": is_stored,
        "leaves": ~lead(step).over(study_window).eqNullSafe(step + 1),
    }
    valid_until_columns = {}
    for component in COMPONENTS:
        matches_previous = (
            lag(component.digest).over(study_window).eqNullSafe(col(component.digest))
        )
        flags[component.changed] = (step > 0) & ~(is_stored & matches_previous)
        flags[f"{component.name}_next"] = lead(component.digest).over(study_window)
        is_version_end = col("leaves") | ~col(f"{component.name}_next").eqNullSafe(
            col(component.digest)
        )
        valid_until_columns[_until(component)] = F.min(when(is_version_end, step)).over(
            forward_window
        )
    digest_columns = (
        name
        for component in COMPONENTS
        for name in (component.digest, f"{component.name}_next")
    )
    return (
        trace.withColumns(flags).withColumns(valid_until_columns).drop(*digest_columns)
    )


def filter_change_points(trace: DataFrame, last_step: int) -> DataFrame:
    """Keep the trace rows needed for writes: the baseline, changes and rows preceding a deletion.

    All other rows repeat the previous step and are covered by an earlier row's ``until`` column.
    """
    has_changes = col(CORE.changed) | col(DERIVED.changed)
    return trace.filter(
        (col(STEP) == 0) | has_changes | (col("leaves") & (col(STEP) < last_step))
    )


def join_changed_texts(
    trace: DataFrame, history: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Return trace rows with a changed component, joined to the JSON text of their components."""
    join_keys = [DOWNLOAD, KEY]
    changed_rows = trace.filter(col(CORE.changed) | col(DERIVED.changed))
    candidates = bloom_prefilter(
        history.select(*join_keys, DOCUMENT), changed_rows.select(*join_keys)
    )
    documents = greatest_per_key(candidates, join_keys).join(
        with_shuffle_hint(changed_rows), join_keys
    )
    return with_components(repartition_small_input(documents), layout).drop(DOCUMENT)


def build_change_sets(
    trace: DataFrame, changed_rows: DataFrame, steps: DataFrame, last_step: int
) -> dict[str, DataFrame]:
    """Build the upserts, deletions and versions for all steps, tagging each row with its step."""
    deleted_rows = trace.filter(col("leaves") & (col(STEP) < last_step))
    return {
        "upserts": as_upserts(changed_rows, STEP),
        "deletions": as_deletions(deleted_rows.withColumn(STEP, col(STEP) + 1), STEP),
        "versions": steps.select(STEP, explode("envelopes").alias(ENVELOPE)),
    }


def build_table_versions(
    trace: DataFrame,
    changed_rows: DataFrame,
    stored: DataFrame,
    component: Component,
    steps: Sequence[int],
    num_buckets: int,
) -> DataFrame:
    """Return a stored table's rows after each of ``steps``, hash-partitioned into ``num_buckets``.

    Each version of a document is shuffled once, then exploded into the steps for which it is valid.
    """
    version_columns = (
        KEY,
        component.column,
        STAMP,
        col(STEP).alias("since"),
        _until(component),
    )
    baseline = trace.filter(col(STEP) == 0).drop(STAMP)
    stored_versions = stored.join(with_shuffle_hint(baseline), KEY).select(
        *version_columns
    )
    versions = (
        changed_rows.filter(component.changed)
        .select(*version_columns)
        .union(stored_versions)
        .repartition(num_buckets, KEY)
    )
    valid_steps = F.filter(
        lit(list(steps)),
        lambda step: step.between(col("since"), col(version_columns[-1])),
    )
    return versions.select(
        explode(valid_steps).alias(STEP), KEY, component.column, STAMP
    )


def _until(component: Component) -> str:
    return f"{component.name}_until"
