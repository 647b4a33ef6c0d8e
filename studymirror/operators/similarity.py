"""An exact Jaccard similarity join that avoids an all-pairs comparison.

The items of every set are sorted in one global order, by ascending frequency. If two sets are
similar enough, their first shared items fall in a short prefix of both (prefix filtering; Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Sets are therefore joined on
signatures built from as many prefix items as it takes to be selective, and only the resulting
candidate pairs are compared in full.
"""

import math
from collections.abc import Callable
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from studymirror.functions.columns import digest, record, explode_records
from studymirror.operators.skew import with_shuffle_hint, with_group_aggregates
from studymirror.sources.scratch import materialize, workspace

# Truly similar sets share more signatures as the signatures get longer. Stop extending a
# signature once doing so would multiply its pair count by more than this factor.
MAX_GROWTH = 2.5


def similarity_join(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all ``left_id``, ``right_id`` pairs with a ``similarity`` of at least ``threshold``.

    Both inputs have an ``id`` and an array of ``items``. Items are compared by a 64-bit hash. Empty
    sets match nothing, and identical sets are deduplicated before comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    combined = left.withColumn("on_left", lit(True)).unionByName(
        right.withColumn("on_left", lit(False))
    )
    hashes = sort_array(array_distinct(transform("items", lambda item: xxhash64(item))))
    sets_with_ids = materialize(
        combined.withColumn("items", hashes).withColumn(
            "set", digest(col("items").cast("string"))
        )
    )
    sets = (
        sets_with_ids.filter(F.size("items") > 0)
        .select("on_left", "set", "items")
        .distinct()
    )

    with workspace(left.sparkSession) as checkpoint:
        candidates = materialize(
            generate_candidate_pairs(sets, threshold, checkpoint).distinct()
        )

    overlap = col("shared")
    sizes = (F.size("left_items"), F.size("right_items"))
    return (
        candidates.join(_select_side(sets, "left", "set", "items"), "left_set")
        .join(_select_side(sets, "right", "set", "items"), "right_set")
        .withColumn("shared", F.size(array_intersect("left_items", "right_items")))
        .filter(_meets_threshold(overlap, *sizes, threshold))
        .withColumn("similarity", overlap / (sizes[0] + sizes[1] - overlap))
        .join(_select_side(sets_with_ids, "left", "set", "id"), "left_set")
        .join(_select_side(sets_with_ids, "right", "set", "id"), "right_set")
        .select("left_id", "right_id", "similarity")
    )


def generate_candidate_pairs(
    sets: DataFrame, threshold: Fraction, keep: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return a ``left_set``, ``right_set`` row for each signature that two sets share.

    Sets with the same signature are repeatedly split by their next shared item until they appear
    similar. This prunes sets that share only a few frequent items before any pairs are generated.
    ``keep`` materializes intermediate results.
    """
    total_pairs = F.sum(col("pairs") / col("sets"))
    n_sets = sets.count()
    current = keep(
        _count_shared_signatures(
            _build_initial_signatures(_sort_items_by_frequency(sets), threshold)
        )
    )
    finalized = []
    pending_pairs = math.inf
    previous_pairs = math.inf
    # Iterate while pending pairs outnumber the sets, or each pass still halves them.
    while pending_pairs > n_sets or 0 < pending_pairs < previous_pairs / 2:
        parents = current.withColumns(
            {"parent": col("signature"), "before": col("pairs")}
        )
        children = keep(_count_shared_signatures(_extend_signatures(parents)))
        is_final = (total_pairs > MAX_GROWTH * first("before")) | (
            F.max("missing") <= 0
        )
        final_parents = keep(
            children.groupBy("parent").agg(is_final.alias("is_last")).filter("is_last")
        )
        finalized.append(
            parents.join(with_shuffle_hint(final_parents), "parent", "semi").select(
                current.columns
            )
        )
        current = keep(
            children.join(with_shuffle_hint(final_parents), "parent", "anti").select(
                current.columns
            )
        )
        previous_pairs = pending_pairs
        pending_pairs = current.agg(total_pairs).first()[0] or 0
    signatures = reduce(DataFrame.union, finalized, current)
    sides = (
        _select_side(signatures, side, "set", keep="signature")
        for side in ("left", "right")
    )
    return next(sides).join(next(sides), "signature").drop("signature")


def _sort_items_by_frequency(sets: DataFrame) -> DataFrame:
    """Return each set's ``size`` and, as ``rest``, its items found on both sides, rarest first."""
    items = sets.select("on_left", "set", explode("items").alias("item"))
    shared_item = when(col("pairs") > 0, struct("pairs", "item"))
    return (
        with_group_aggregates(items, ["item"], "set", pairs=_pair_count())
        .groupBy("on_left", "set")
        .agg(
            count("*").alias("size"),
            sort_array(collect_list(shared_item))["item"].alias("rest"),
        )
    )


def _build_initial_signatures(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build single-item signatures, with ``missing`` as the remaining overlap needed for a match.

    The smaller set of a pair must share a larger fraction of its items, so its prefix is shorter.
    Tagging each signature with the smaller side avoids pairing sets on a frequent item that occurs
    late in both.
    """

    def build_seed(left_is_smaller: Column, overlap_ratio: Fraction) -> Column:
        min_overlap = ceil(
            col("size") * overlap_ratio.numerator / overlap_ratio.denominator
        ).cast("int")
        return record(signature=left_is_smaller.cast("long"), missing=min_overlap)

    on_left = col("on_left")
    seeds = build_seed(~on_left, threshold), build_seed(
        on_left, 2 * threshold / (1 + threshold)
    )
    return _extend_signatures(
        sets.select("on_left", "set", "rest", explode_records(seeds))
    )


def _extend_signatures(signatures: DataFrame) -> DataFrame:
    """Extend each signature with every item that could be the next one shared with a match.

    A signature that already has the required overlap is also carried forward without a new item,
    to cover matches that share no further items.
    """
    remaining_items = col("rest")
    missing = col("missing")
    offset = col("skipped")
    max_offset = F.size(remaining_items) - greatest(missing, lit(0))
    extended_columns = {
        "signature": xxhash64("signature", get(remaining_items, offset)),
        "rest": F.slice(remaining_items, offset + 2, F.size(remaining_items)),
        "missing": missing - 1,
    }
    offsets = explode(sequence(lit(0), max_offset))
    extensions = signatures.filter(max_offset >= 0).withColumn("skipped", offsets)
    return extensions.withColumns(extended_columns).drop("skipped", "pairs", "sets")


def _count_shared_signatures(signatures: DataFrame) -> DataFrame:
    """Return the signatures found on both sides, with their ``pairs`` and ``sets`` counts."""
    counts = {"pairs": _pair_count(), "sets": count("*")}
    return with_group_aggregates(signatures, ["signature"], "set", **counts).filter(
        "pairs > 0"
    )


def _pair_count() -> Column:
    return count_if("on_left").cast("double") * count_if(~col("on_left"))


def _meets_threshold(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    union_size = (size + other_size - overlap).cast("long")
    return (
        overlap.cast("long") * threshold.denominator >= union_size * threshold.numerator
    )


def _select_side(
    df: DataFrame, side: str, *columns: str, keep: str | None = None
) -> DataFrame:
    """Select the rows of one join side, prefixing ``columns`` with the side's name."""
    renamed = [col(name).alias(f"{side}_{name}") for name in columns]
    side_df = df.filter(col("on_left") == (side == "left"))
    return with_shuffle_hint(side_df.select(*renamed, *([keep] if keep else [])))
