"""Compute field-level diffs of the core component."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, when

from studymirror.functions.columns import evaluate_once
from studymirror.functions.documents import core_component
from studymirror.functions.json_trees import diff_leaves, create_merge_patch
from studymirror.functions.json_values import PARSED_COLUMN, with_parsed
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.keys import greatest_per_key
from studymirror.operators.skew import with_shuffle_hint
from studymirror.runtime import repartition_small_input
from studymirror.schema import CORE, DOCUMENT, KEY


def field_level_diff(
    snapshot: DataFrame, core: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Return one row per study and core field that was added, removed or changed."""
    change_kind = (
        when(col("old_value").isNull(), "ADDED")
        .when(col("new_value").isNull(), "REMOVED")
        .otherwise("CHANGED")
    )
    return (
        _find_changed_cores(snapshot, core, layout)
        .select(KEY, inline(diff_leaves(col("old"), col("new"))))
        .select(KEY, "path", change_kind.alias("change_kind"), "old_value", "new_value")
    )


def merge_patch_changeset(
    snapshot: DataFrame, core: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Build a JSON merge patch per core update and flag whether it reproduces the update exactly."""
    merge_patch = create_merge_patch(col("old"), col("new"))
    patches = evaluate_once(
        _find_changed_cores(snapshot, core, layout), update=merge_patch
    )
    return patches.select(KEY, "update.*").filter(col("patch") != "{}")


def _find_changed_cores(
    snapshot: DataFrame, core: DataFrame, layout: DocumentLayout
) -> DataFrame:
    """Return stored (``old``) and ``new`` core payloads that differ, so only these are traversed."""
    stored = greatest_per_key(core.select(KEY, col(CORE.column).alias("old")))
    joined = greatest_per_key(snapshot.select(KEY, DOCUMENT)).join(
        with_shuffle_hint(stored), KEY
    )
    cores = evaluate_once(
        with_parsed(repartition_small_input(joined), DOCUMENT),
        new=core_component(col(PARSED_COLUMN), layout),
    )
    return cores.filter(col("old") != col("new")).select(KEY, "old", "new")
