"""Assign ordered, global row numbers without moving all rows to a single partition."""

from collections.abc import Callable
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
)

# monotonically_increasing_id() stores the partition id above this many bits of row offset.
PARTITION_SHIFT = 33


def with_global_rank(
    df: DataFrame, materialize: Callable[[DataFrame], DataFrame], *order_by: str
) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` column, ordered by ``order_by``.

    Rows are range-partitioned, numbered within each partition and written to a scratch table by
    ``materialize``. Only the partition row counts are collected to the driver.
    """
    ranked = materialize(
        df.orderBy(*order_by).withColumn("rank", monotonically_increasing_id())
    )
    ranked = ranked.withColumn("range", shiftright("rank", PARTITION_SHIFT))
    partition_sizes = sorted(ranked.groupBy("range").count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=0)
    offsets = {
        partition_id: start - (partition_id << PARTITION_SHIFT)
        for (partition_id, _), start in zip(partition_sizes, starts)
    }
    columns = [
        pa.array(values, pa.int64()) for values in (offsets.keys(), offsets.values())
    ]
    offsets_df = df.sparkSession.createDataFrame(
        pa.table(columns, names=["range", "shift"])
    )
    joined = ranked.join(broadcast(offsets_df), "range")
    return joined.select(*df.columns, (col("rank") + col("shift")).alias("rank"))
