"""Split large text files at record boundaries so that tasks can read them in parallel.

A raw byte range can start or end mid-record. Both offsets are therefore advanced to the next
record boundary, leaving no gaps or overlaps between adjacent splits.
"""

from typing import BinaryIO

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

SPLIT_BYTES = 32 * 1024 * 1024


def compute_byte_ranges(listing_df: DataFrame, piece_bytes: int) -> DataFrame:
    """Divide each file's ``size`` into ``[start, end)`` byte ranges, with one row per range."""
    starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(piece_bytes))
    end = least(col("start") + piece_bytes, "size")
    return listing_df.withColumn("start", explode(starts)).withColumn("end", end)


def find_record_end(file: BinaryIO, offset: int, in_quotes: bool | None = None) -> int:
    """Return the position just past the first record-ending newline at or after ``offset``.

    For formats that allow quoted newlines, ``in_quotes`` says whether ``offset`` is inside quotes.
    """
    file.seek(offset)
    while line := file.readline():
        if in_quotes is not None and line.count(b'"') % 2:
            in_quotes = not in_quotes
        if not in_quotes:
            break
    return file.tell()


def read_byte_range(file: BinaryIO, start: int, end: int) -> bytes:
    """Read the bytes from ``start`` (inclusive) to ``end`` (exclusive)."""
    file.seek(start)
    return file.read(end - start)
