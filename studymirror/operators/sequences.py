"""Compute lag values over a skewed change log without sending a whole study to one task.

Changes are ordered by timestamp and then change id. One study can account for a third of the log,
so the log is range-partitioned into slices and lags are first computed within each slice. Only the
rows at slice boundaries then share a window partition, and their count does not grow with the log.
"""

import operator
from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    lpad,
    split,
    when,
    xxhash64,
)

from studymirror.functions.columns import in_sample, instant, let, seconds_between
from studymirror.operators.keys import drop_null_keys
from studymirror.schema import CHANGE_ID, CHANGED_AT, KEY

# The log is range-partitioned into 2**SLICE_BITS slices.
SLICE_BITS = 12


class Lag(NamedTuple):
    """Specifies the nth previous non-null value of ``column``, where n is ``steps``."""

    column: str
    steps: int = 1


def deduplicate_changes(change_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate the change log and drop changes with a null study id.

    Returns the change id, study id, timestamp and ``columns``. Rows with the same change id are
    exact duplicates, so it is enough to compare this narrow projection.
    """
    return (
        drop_null_keys(change_log)
        .select(CHANGE_ID, KEY, CHANGED_AT, *columns)
        .distinct()
    )


def slice_number(change_log: DataFrame, bits: int = SLICE_BITS) -> Column:
    """Return the index of the ``change_log`` slice that contains each change.

    The boundaries are changes sampled by hash, so slices stay similar in size even if many changes
    share a timestamp. The choice of boundaries affects only load balancing, never the results.
    """
    sample = change_log.filter(
        in_sample(CHANGE_ID, 2**bits / max(change_log.count(), 1))
    )
    sort_keys = sample.select(_sort_key().alias("place")).distinct()
    boundary_rows = sort_keys.orderBy(xxhash64("place")).take(2**bits - 1)
    boundaries = split(
        lit(",".join(sorted(sort_key for (sort_key,) in boundary_rows))), ","
    )
    strides = lit([2**bit for bit in reversed(range(bits))])

    def find_slice_index(sort_key: Column) -> Column:
        def bisect_step(index: Column, stride: Column) -> Column:
            candidate = index + stride
            return when(
                get(boundaries, candidate - 1) <= sort_key, candidate
            ).otherwise(index)

        return aggregate(strides, lit(0), bisect_step)

    return let(_sort_key(), find_slice_index)


def with_earlier(
    changes: DataFrame, slices: Column, by: Sequence[str] = (KEY,), **wanted: Lag
) -> DataFrame:
    """Add values from earlier changes of the same sequence: ``lag(..) IGNORE NULLS`` per ``by``.

    ``slices`` is the ``slice_number`` of the log that the changes come from.
    """

    def get_offset_value(function_name: str, lag: Lag, window: WindowSpec) -> Column:
        return expr(f"{function_name}(`{lag.column}`, {lag.steps}) IGNORE NULLS").over(
            window
        )

    slice_window = Window.partitionBy(*by, "slice").orderBy(CHANGED_AT, CHANGE_ID)
    boundary_window = Window.partitionBy(*by, "lane").orderBy(CHANGED_AT, CHANGE_ID)

    def crosses_slice_boundary(lag: Lag) -> Column:
        needs_earlier_slice = get_offset_value("lag", lag, slice_window).isNull()
        feeds_later_slice = (
            col(lag.column).isNotNull()
            & get_offset_value("lead", lag, slice_window).isNull()
        )
        return needs_earlier_slice | feeds_later_slice

    # Boundary rows from all slices get a null "lane" so that they share a window partition. Other
    # rows already have their lag values and stay partitioned by slice.
    is_boundary_row = reduce(operator.or_, map(crosses_slice_boundary, wanted.values()))
    with_local_lags = changes.withColumn("slice", slices).withColumns(
        {
            "lane": when(~is_boundary_row, col("slice")),
            **{
                name: get_offset_value("lag", lag, slice_window)
                for name, lag in wanted.items()
            },
        }
    )
    lag_cols = {
        name: coalesce(name, get_offset_value("lag", lag, boundary_window))
        for name, lag in wanted.items()
    }
    return with_local_lags.withColumns(lag_cols).drop("slice", "lane")


def _sort_key() -> Column:
    """Encode timestamp and change id as one sortable string, which is much cheaper to compare."""
    epoch_seconds = seconds_between(instant(datetime(1970, 1, 1)), col(CHANGED_AT))
    key_parts = ((epoch_seconds * 1_000_000).cast("long"), col(CHANGE_ID))
    # Flip the sign bit so that negative numbers sort first.
    return concat(
        *(lpad(F.hex(part.bitwiseXOR(-(2**63))), 16, "0") for part in key_parts)
    )
