"""Return rows from a Python worker to Spark in size-limited Arrow batches."""

from collections.abc import Iterable, Iterator

import pyarrow as pa

BATCH_ROWS = 10_000
BATCH_BYTES = 16 * 1024 * 1024


def to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Convert tuples to record batches. Only binary (file content) columns count towards the size."""
    binary_indices = [
        index for index, field in enumerate(schema) if pa.types.is_binary(field.type)
    ]
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        for index in binary_indices:
            buffered_bytes += len(row[index] or b"")
        if len(buffer) >= BATCH_ROWS or buffered_bytes >= BATCH_BYTES:
            yield _pack(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _pack(buffer, schema)


def _pack(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        pa.array(values, field.type) for values, field in zip(zip(*rows), schema)
    ]
    return pa.record_batch(columns, schema=schema)
