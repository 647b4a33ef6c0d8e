"""Deduplicate and filter tables by key while shuffling as little payload data as possible.

Keys are a few bytes and payloads are kilobytes, so an extra scan of the key column is cheap if it
keeps the payloads out of a shuffle.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from studymirror.operators.skew import with_group_aggregates
from studymirror.runtime import repartition_small_input
from studymirror.schema import KEY

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
BLOOM_FILTER_WORDS_SETTING = "spark.studymirror.keyFilterWords"
DEFAULT_BLOOM_FILTER_WORDS = 1 << 22

_MAY_MATCH = "may_match"


def drop_null_keys(rows: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Drop rows with a null in any key column."""
    return rows.filter(reduce(operator.and_, (col(key).isNotNull() for key in keys)))


def greatest_per_key(rows: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Keep the maximum row per non-null key, comparing non-key columns in order with nulls first.

    Partial aggregation runs before the shuffle, so hot keys do not cause skew. The result is
    partitioned by the key, and a downstream join on the key reuses that partitioning.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    max_rows = (
        drop_null_keys(rows, keys)
        .groupBy(*keys)
        .agg(F.max(struct(*value_cols)).alias("winner"))
    )
    return max_rows.select(*keys, "winner.*").select(*rows.columns)


def deduplicate_by_max_text(
    rows: DataFrame,
    text: str,
    keys: Sequence[str] = (KEY,),
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    **columns: Column,
) -> DataFrame:
    """Return ``columns``, computed after ``prepare``, for the maximum ``text`` per non-null key.

    The text column is scanned once and reduced to ``columns`` on the map side. It is shuffled as a
    tiebreaker only for rows that a key-only scan has flagged as possible duplicates.
    """
    rows = drop_null_keys(rows, keys).select(*keys, text)
    flagged = repartition_small_input(
        _flag_bloom_matches(rows, find_duplicate_keys(rows, keys))
    )
    tiebreaker = when(col(_MAY_MATCH), col(text)).alias("rival_text")
    output_cols = (column.alias(name) for name, column in columns.items())
    return greatest_per_key(
        prepare(flagged).select(*keys, tiebreaker, *output_cols), keys
    ).drop("rival_text")


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Return the keys that occur more than once."""
    return rows.groupBy(*keys).count().filter(col("count") > 1).select(*keys)


def bloom_prefilter(rows: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Filter ``rows`` to ``lookup_keys`` without shuffling ``rows``. False positives may remain."""
    return _flag_bloom_matches(rows, lookup_keys).filter(_MAY_MATCH).drop(_MAY_MATCH)


def find_discarded_rows(
    rows: DataFrame, text: str, by: Sequence[str] = ()
) -> DataFrame:
    """Find the rows dropped when keeping the maximum ``text`` per id within each ``by`` group.

    Returns one row per distinct id and text, with the ``reason`` (``null_id`` or ``repeated_id``)
    and the number of ``copies`` that were dropped.
    """
    keys = [*by, KEY]
    is_null_key = col(KEY).isNull()
    candidate_keys = (
        rows.groupBy(*keys)
        .count()
        .filter(is_null_key | (col("count") > 1))
        .select(*keys)
    )
    text_counts = bloom_prefilter(rows, candidate_keys).groupBy(*keys, text).count()
    counts_with_max = with_group_aggregates(
        text_counts, keys, text, winner=F.max(struct(text, "count"))
    )
    is_retained = ~is_null_key & (struct(text, "count") == col("winner"))
    return counts_with_max.select(
        *keys,
        text,
        when(is_null_key, "null_id").otherwise("repeated_id").alias("reason"),
        (col("count") - is_retained.cast("long")).alias("copies"),
    ).filter(col("copies") > 0)


def _flag_bloom_matches(rows: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Flag the rows that may match ``lookup_keys`` on its columns.

    The Bloom filter has a fixed maximum size, so it is always safe to broadcast. At the default
    size, the false positive rate climbs beyond some tens of millions of keys, which affects
    performance but never correctness.
    """
    num_words = rows.sparkSession.conf.get(
        BLOOM_FILTER_WORDS_SETTING, str(DEFAULT_BLOOM_FILTER_WORDS)
    )
    word_index, bitmask = _bloom_filter_position(lookup_keys.columns, int(num_words))
    bloom_filter = lookup_keys.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bitmask).alias("filter_bits")
    )
    probed = rows.join(
        broadcast(bloom_filter), word_index == col("filter_word"), "left"
    )
    may_match = col("filter_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.select(*rows.columns, may_match.alias(_MAY_MATCH))


def _bloom_filter_position(
    keys: Sequence[str], num_words: int
) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask for its three bit positions."""
    key_hash = xxhash64(*keys)
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    )
    masks = (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions)
    return pmod(key_hash, lit(num_words)), reduce(lambda a, b: a.bitwiseOR(b), masks)
