"""Run NumPy and Arrow code on text columns in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studymirror.sources.arrow import to_batches

# Processing a slice uses tens of times its size in memory.
SLICE_BYTES = 2 * 1024 * 1024
# Minimum size counted per row, which bounds the row count in slices of short texts.
ROW_BYTES = 512
CELLS_PER_PART = 4096
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def column(name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots."""
    return col("`" + name.replace("`", "``") + "`")


def text_of(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(column(name).cast("string"), lit(""))


def well_formed(array: pa.Array) -> pa.Array:
    """Replace invalid UTF-8, which Spark allows. Arrow validates it several times faster."""
    try:
        array.validate(full=True)
    except pa.ArrowInvalid:
        encoded = values(array.cast(pa.large_binary()))
        return pa.array([text.decode(errors="replace") for text in encoded], array.type)
    return array


def slice_bounds(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return balanced row ranges of about ``max_bytes`` of text each, never splitting a text."""
    ends = np.cumsum(
        np.maximum(pc.binary_length(texts).to_numpy(), ROW_BYTES), dtype=np.int64
    )
    total_bytes = int(ends.max(initial=1))
    target_bytes = total_bytes // max(round(total_bytes / max_bytes), 1) + 1
    starts = np.flatnonzero(np.diff(ends // target_bytes, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repair invalid UTF-8 and split batches into slices of bounded ``text`` size."""
    for batch in batches:
        batch = pa.record_batch(list(map(well_formed, batch.columns)), batch.schema)
        for row_range in slice_bounds(batch["text"]):
            yield batch[row_range]


def values(strings: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def release_memory() -> None:
    """Return unused pool memory to the OS. Workers otherwise retain it, even when idle."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to workers, unless the session already sets a limit."""
    spark.conf.set(
        ARROW_BATCH_BYTES_KEY, spark.conf.get(ARROW_BATCH_BYTES_KEY, str(SLICE_BYTES))
    )


def with_arrow_columns(
    df: DataFrame, compute: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` with an Arrow UDF, replacing columns with the same names.

    ``compute`` receives a slice of each input as an Arrow array and returns one sequence per new
    column. The first input must be a non-null string or binary column; its size determines the
    slice boundaries.
    """
    limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            input_arrays = list(map(well_formed, batch.flatten()))
            for row_range in slice_bounds(input_arrays[0]):
                outputs = compute(*(array[row_range] for array in input_arrays))
                arrays = [
                    pa.array(array, field.type) for array, field in zip(outputs, fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    input_struct = struct(*(value.alias(f"input{n}") for n, value in enumerate(inputs)))
    other_cols = [
        column(name) for name in df.columns if name.lower() not in output_schema.names
    ]
    # The inline generator stops Spark from duplicating the UDF call in a downstream filter.
    return df.select(
        *other_cols,
        inline(F.array(arrow_udf(process_batches, output_schema)(input_struct))),
    )


def sum_count_vectors(
    df: DataFrame,
    count_fn: Callable[[Iterator[pa.RecordBatch]], Mapping[str, np.ndarray]],
) -> dict[str, np.ndarray]:
    """Sum fixed-length count vectors by label across all partitions.

    ``count_fn`` receives a partition's rows in slices and returns vectors keyed by label. They are
    summed in chunks on the executors, so only one vector per label is collected to the driver.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL("label string, start long, cells binary")
    arrow_schema = to_arrow_schema(schema)

    def emit_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for label, vector in count_fn(slice_batches(batches)).items():
            for start in range(0, len(vector), CELLS_PER_PART):
                yield label, start, vector[start : start + CELLS_PER_PART].astype(
                    "<i8"
                ).tobytes()

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        totals: dict = {}
        for batch in batches:
            for label, start, cells in zip(*map(values, batch.columns)):
                totals[label, start] = totals.get((label, start), 0) + np.frombuffer(
                    cells, "<i8"
                )
        return ((*key, total.tobytes()) for key, total in totals.items())

    chunks_df = (
        df.mapInArrow(
            lambda batches: to_batches(emit_chunks(batches), arrow_schema), schema
        )
        .repartition("label", "start")
        .mapInArrow(
            lambda batches: to_batches(sum_chunks(batches), arrow_schema), schema
        )
    )
    return {
        label: np.frombuffer(b"".join(chunk.cells for chunk in chunks), "<i8")
        for label, chunks in groupby(
            sorted(chunks_df.collect()), key=lambda chunk: chunk.label
        )
    }


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group consecutive rows by the integer ``key`` column and yield each group's batch slices."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = batch[key].to_numpy()
            starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
            for start, end in zip(starts, [*starts[1:], len(keys)]):
                yield keys[start], batch.slice(start, end - start)

    for _, group in groupby(split_by_key(), key=lambda pair: pair[0]):
        yield (batch_slice for _, batch_slice in group)
