"""Joins and group aggregates that stay parallel when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

SALT_BUCKETS = 4096
ROWS_PER_SALT = 20_000
MAX_SALTED_KEYS = 10_000


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window, without moving a group to one partition.

    Rows are salted by ``salt_by``, and a group's aggregates are replicated only to the salts that
    its rows use. Replication is bounded by the row count for a small group, while a hot key is
    spread over up to ``SALT_BUCKETS`` buckets. Null keys form a group.

    ``rows`` is read twice. Spark computes it only once if it ends in a shuffle and the aggregates
    use all of its columns.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(salt_by), lit(SALT_BUCKETS)))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups = salted.groupBy(*keys).agg(collect_set("salt").alias("salts"), *agg_exprs)
    salted_key = struct(*keys, "salt").alias("lane")
    replicated = groups.withColumn("salt", explode("salts")).select(
        salted_key, *aggregates
    )
    joined = salted.select(*rows.columns, salted_key).join(
        with_shuffle_hint(replicated), "lane"
    )
    return joined.drop("lane")


def with_shuffle_hint(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a side that grows with the data is not broadcast.

    Spark's size estimates ignore decompression and the rows that a generator adds.
    """
    return rows.hint("merge")


def salted_full_join(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Full outer join two scans on ``key``, salting hot keys.

    Spark's skew handling cannot split this join type. Each side of a hot key is split into salt
    buckets and replicated, so every pair of left and right buckets is joined separately. Only the
    ``MAX_SALTED_KEYS`` hottest keys are salted, which bounds the broadcast; all other keys are
    joined normally. Null keys are spread across buckets and match nothing.
    """
    salt_counts = broadcast(_compute_hot_key_salts(left, right, key, rows_per_salt))
    sides = [
        _salt_and_replicate(left, salt_counts, key, "left", "right"),
        _salt_and_replicate(right, salt_counts, key, "right", "left"),
    ]
    joined = sides[0].join(sides[1], [key, "left_lane", "right_lane"], "full")
    # A salt bucket can be empty by chance. Rows joined to it look unmatched but match elsewhere.
    is_spurious = (col("left_has_partner") & col("right_has_partner").isNull()) | (
        col("right_has_partner") & col("left_has_partner").isNull()
    )
    columns = dict.fromkeys([key, *left.columns, *right.columns])
    return joined.filter(~is_spurious.eqNullSafe(True)).select(*columns)


def _compute_hot_key_salts(
    left: DataFrame, right: DataFrame, key: str, rows_per_salt: int
) -> DataFrame:
    def count_salts(on_side: Column) -> Column:
        return least(ceil(count_if(on_side) / rows_per_salt), lit(SALT_BUCKETS))

    on_left = col("on_left")
    keys = left.select(key, lit(True).alias("on_left")).union(
        right.select(key, lit(False))
    )
    salt_counts = keys.groupBy(key).agg(
        count_salts(on_left).alias("left_lanes"),
        count_salts(~on_left).alias("right_lanes"),
    )
    max_salts = greatest("left_lanes", "right_lanes")
    return (
        salt_counts.filter(max_salts > 1)
        .orderBy(max_salts.desc(), key)
        .limit(MAX_SALTED_KEYS)
    )


def _salt_and_replicate(
    rows: DataFrame, salt_counts: DataFrame, key: str, side: str, other_side: str
) -> DataFrame:
    """Assign each row a salt for its own side and replicate it for every salt of the other side."""
    # Salt by row position so that duplicate rows are spread out. A retried scan is deterministic.
    hashed = rows.withColumn("ticket", xxhash64(monotonically_increasing_id()))
    num_salts = when(col(key).isNull(), SALT_BUCKETS).otherwise(
        greatest(f"{side}_lanes", lit(1))
    )
    num_replicas = greatest(f"{other_side}_lanes", lit(1))
    return hashed.join(salt_counts, key, "left").select(
        *rows.columns,
        pmod("ticket", num_salts).alias(f"{side}_lane"),
        explode(sequence(lit(0), num_replicas - 1)).alias(f"{other_side}_lane"),
        coalesce(col(f"{other_side}_lanes") > 0, lit(False)).alias(
            f"{side}_has_partner"
        ),
    )
