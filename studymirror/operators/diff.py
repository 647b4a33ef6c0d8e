"""Compare a full snapshot with the stored tables or with another snapshot."""

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    lit,
    md5,
    raise_error,
    when,
)

from studymirror.functions.changes import classify_change_pattern
from studymirror.functions.columns import (
    digest,
    in_sample,
    matching_labels,
    record,
    explode_records,
)
from studymirror.functions.json_edits import NormalizationRules, normalize
from studymirror.functions.json_values import PARSED_COLUMN, with_parsed
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.components import with_components
from studymirror.operators.keys import (
    greatest_per_key,
    drop_null_keys,
    deduplicate_by_max_text,
)
from studymirror.operators.skew import salted_full_join, with_shuffle_hint
from studymirror.runtime import repartition_small_input
from studymirror.schema import (
    COLUMNS_TO_UPDATE,
    COMPONENTS,
    CORE,
    DELETE,
    DERIVED,
    DOCUMENT,
    DOWNLOAD,
    ENVELOPE,
    INSERT,
    KEY,
    OPERATION,
    UPDATE,
    Component,
)

CHANGE_PATTERNS = ("BOTH", "CORE_ONLY", "DERIVED_ONLY", "UNCHANGED")


def compute_stored_digests(
    stored: DataFrame, component: Component, *extra_columns: Column
) -> DataFrame:
    """Project a stored table to the columns needed for comparison: id, presence flag and digest."""
    is_present = lit(True).alias(component.held)
    return stored.select(
        KEY,
        is_present,
        digest(component.column).alias(component.digest),
        *extra_columns,
    )


def compare_with_stored(
    snapshot: DataFrame,
    core: DataFrame,
    derived: DataFrame,
    layout: DocumentLayout = STUDY_LAYOUT,
    is_split: bool = False,
) -> DataFrame:
    """Return the components of each id in a snapshot, flagging those that need to be written.

    ``core`` and ``derived`` must have one row per id. A component has changed if its stored text,
    compared without normalization, is missing, null or different. A single shuffle both deduplicates
    the documents and co-partitions them with the stored digests; stored text is never shuffled.

    If ``is_split`` is true, the snapshot already has one row of components per id and is used as is.
    """
    joined = snapshot if is_split else greatest_per_key(snapshot.select(KEY, DOCUMENT))
    for stored, component in zip((core, derived), COMPONENTS):
        joined = joined.join(
            with_shuffle_hint(compute_stored_digests(stored, component)), KEY, "left"
        )
    flags = {
        component.changed: ~digest(require_text(component)).eqNullSafe(
            col(component.digest)
        )
        for component in COMPONENTS
    }
    flags["is_stored"] = coalesce(CORE.held, DERIVED.held, lit(False))
    components = (
        joined if is_split else with_components(repartition_small_input(joined), layout)
    )
    return components.withColumns(flags)


def require_text(component: Component) -> Column:
    """Return a component's new text, failing the job if it is null so that no null is stored."""
    error_message = concat(
        lit("The record of "), col(KEY), lit(" is not one JSON object")
    )
    return coalesce(component.column, raise_error(error_message))


def as_upserts(comparison: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the changed rows of a comparison to the change set's upsert schema."""
    change_flags = {
        component.column: col(component.changed) for component in COMPONENTS
    }
    return comparison.filter(col(CORE.changed) | col(DERIVED.changed)).select(
        *extra_columns,
        KEY,
        CORE.column,
        DERIVED.column,
        ENVELOPE,
        when(col("is_stored"), UPDATE).otherwise(INSERT).alias(OPERATION),
        CORE.changed,
        DERIVED.changed,
        matching_labels(change_flags).alias(COLUMNS_TO_UPDATE),
    )


def as_deletions(deleted_rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Project deleted ids and their ``held`` flags to the change set's deletion schema."""
    presence_flags = {component.column: col(component.held) for component in COMPONENTS}
    return deleted_rows.select(
        *extra_columns,
        KEY,
        lit(DELETE).alias(OPERATION),
        matching_labels(presence_flags).alias(COLUMNS_TO_UPDATE),
    )


def detect_upserts(
    snapshot: DataFrame,
    core: DataFrame,
    derived: DataFrame,
    layout: DocumentLayout = STUDY_LAYOUT,
    is_split: bool = False,
) -> DataFrame:
    """Return new and changed studies. Each row has both components and lists the ones to write."""
    return as_upserts(compare_with_stored(snapshot, core, derived, layout, is_split))


def detect_deletions(
    snapshot: DataFrame, core: DataFrame, derived: DataFrame
) -> DataFrame:
    """Return stored ids missing from the snapshot and the tables containing them. Reads only keys."""
    sources = {"listed": snapshot, CORE.held: core, DERIVED.held: derived}
    tagged_keys = (
        drop_null_keys(df).select(KEY, lit(name).alias("place"))
        for name, df in sources.items()
    )
    all_keys = reduce(DataFrame.union, tagged_keys)
    key_presence = all_keys.groupBy(KEY).agg(
        *(bool_or(col("place") == name).alias(name) for name in sources)
    )
    return as_deletions(key_presence.filter(~col("listed")))


def combine_state(core: DataFrame, derived: DataFrame) -> DataFrame:
    """Full outer join the two stored tables as is and add the MD5 hash of each component's text."""
    join_inputs = core.select(KEY, CORE.column), derived.select(KEY, DERIVED.column)
    joined = salted_full_join(*join_inputs, KEY)
    return joined.withColumns(
        {f"{component.name}_hash": md5(component.column) for component in COMPONENTS}
    )


def diff_documents(
    old: DataFrame,
    new: DataFrame,
    rules: NormalizationRules,
    key_column: str = KEY,
    document_column: str = DOCUMENT,
) -> DataFrame:
    """Diff two tables after normalizing with ``rules`` and return each changed key with its operation."""

    def compute_digests(df: DataFrame, digest_column: str) -> DataFrame:
        parse = partial(with_parsed, text_column=document_column)
        text = coalesce(normalize(col(PARSED_COLUMN), rules), document_column, lit(""))
        return deduplicate_by_max_text(
            df, document_column, [key_column], parse, **{digest_column: digest(text)}
        )

    old_digest = col("old_digest")
    new_digest = col("new_digest")
    operation = (
        when(old_digest.isNull(), INSERT)
        .when(new_digest.isNull(), DELETE)
        .otherwise(UPDATE)
    )
    joined = compute_digests(old, "old_digest").join(
        compute_digests(new, "new_digest"), key_column, "full"
    )
    return joined.filter(~old_digest.eqNullSafe(new_digest)).select(
        key_column, operation.alias(OPERATION)
    )


def diff_first_and_last(
    history: DataFrame,
    rules: NormalizationRules,
    key_column: str = KEY,
    document_column: str = DOCUMENT,
    download_column: str = DOWNLOAD,
) -> DataFrame:
    """Run ``diff_documents`` on the earliest and latest snapshots, ordered by ``download_column``."""
    download_bounds = history.agg(
        F.min(download_column), F.max(download_column)
    ).first()
    earliest, latest = (
        history.filter(col(download_column) == bound) for bound in download_bounds
    )
    return diff_documents(earliest, latest, rules, key_column, document_column)


def estimate_change_shares(
    snapshot: DataFrame,
    core: DataFrame,
    derived: DataFrame,
    error: float = 0.02,
    failure_probability: float = 1e-6,
    layout: DocumentLayout = STUDY_LAYOUT,
) -> DataFrame:
    """Estimate the share of a snapshot's studies with each change pattern from a fixed-size sample.

    By Hoeffding's inequality, all estimates are within ``error`` with probability at least
    ``1 - failure_probability``. Sampling by a hash of the id selects the same studies from all three
    tables without a join and makes the estimate deterministic. A snapshot smaller than the sample
    size is compared in full.
    """
    sample_size = math.log(2 * len(CHANGE_PATTERNS) / failure_probability) / (
        2 * error**2
    )
    study_count = drop_null_keys(snapshot).select(KEY).distinct().count()
    is_sampled = in_sample(KEY, sample_size / max(study_count, 1))
    comparison = compare_with_stored(
        snapshot.filter(is_sampled),
        greatest_per_key(core.filter(is_sampled).select(KEY, CORE.column)),
        greatest_per_key(derived.filter(is_sampled).select(KEY, DERIVED.column)),
        layout,
    )
    pattern = classify_change_pattern(
        col(CORE.changed), col(DERIVED.changed), "UNCHANGED"
    )
    shares = comparison.agg(
        *(avg((pattern == name).cast("int")).alias(name) for name in CHANGE_PATTERNS)
    )
    return shares.select(
        explode_records(
            record(
                change_pattern=lit(name),
                studies=lit(study_count).cast("long"),
                share=coalesce(name, lit(0.0)),
            )
            for name in CHANGE_PATTERNS
        )
    )
