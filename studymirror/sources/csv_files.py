"""Read CSV files with a header row and convert them to Parquet."""

import io
from collections.abc import Iterator, Mapping
from contextlib import nullcontext

import pyarrow as pa
import pyarrow.csv
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, lit, substr, when

from studymirror.errors import MissingInputError
from studymirror.runtime import cached
from studymirror.sources.filesystem import Location
from studymirror.sources.folders import FILE_PATH, map_file_batches, map_files
from studymirror.sources.pieces import (
    SPLIT_BYTES,
    compute_byte_ranges,
    read_byte_range,
    find_record_end,
)
from studymirror.sources.tables import write_table

# Candidate column types, narrowest first, with the pattern that every value must match.
_CELL_TYPE_PATTERNS = {
    "boolean": r"(?i)\A(?:true|false)\z",
    "bigint": r"\A[-+]?(?!0[0-9])[0-9]+\z",
    "double": r"\A[-+]?(?!0[0-9])(?:[0-9]{1,18}|[0-9]+\.[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?\z",
}
_QUOTE_COUNT_SCHEMA = pa.schema(
    {
        FILE_PATH: pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "quotes": pa.int64(),
    }
)


def csv_to_parquet(
    spark: SparkSession,
    source: str,
    target: str,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Convert the CSV files at ``source`` to one typed Parquet table and return the written table.

    Columns listed in ``types`` are cast to the given Spark type, and an invalid cast fails the job.
    The types of the remaining columns are inferred from their values.
    """
    raw_df, types = read_csv_text(spark, source), dict(types or {})
    untyped_df = raw_df.drop(*types)
    with cached(raw_df) if untyped_df.columns else nullcontext():
        types |= infer_types(untyped_df) if untyped_df.columns else {}
        typed_cols = (
            raw_df[f"`{name}`"].cast(types.get(name, "string"))
            for name in raw_df.columns
        )
        return write_table(raw_df.select(*typed_cols), target)


def read_csv_text(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read RFC 4180 files with a common header as string columns. Empty values become null.

    Spark's reader processes a multiline CSV file in a single task and rewrites embedded line
    breaks. This reader splits every file on record boundaries and parses the splits with Arrow.
    """
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    root = str(Location(spark, path).enclosing_folder())
    relative_path = substr("path", lit(len(root.rstrip("/")) + 2))
    listing = files.select(
        relative_path.alias(FILE_PATH), F.col("length").alias("size")
    )

    def read_names(file: pa.NativeFile, entry: dict) -> Iterator[tuple]:
        yield (_read_header(io.BufferedReader(file))[0],)

    first_file = listing.orderBy(FILE_PATH).limit(1)
    headers = map_files(
        first_file, root, read_names, pa.schema({"names": pa.list_(pa.string())})
    ).collect()
    if not headers:
        raise MissingInputError(f"There is no CSV file at {path}")
    schema = pa.schema(dict.fromkeys(headers[0]["names"], pa.string()))

    def parse_split(file: pa.NativeFile, split: dict) -> list[pa.RecordBatch]:
        reader = io.BufferedReader(file)
        names, header_line = _read_header(reader)
        if names != schema.names:
            raise ValueError(
                f"{split[FILE_PATH]} has the header {names}, not {schema.names}"
            )
        start = find_record_end(reader, split["start"], split["quoted_start"])
        end = find_record_end(reader, split["end"], split["quoted_end"])
        return _parse_csv(
            header_line + read_byte_range(reader, start, end), schema
        ).to_batches()

    return map_file_batches(
        _compute_splits(listing, root, split_bytes), root, parse_split, schema
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits every value of each column, omitting all-null columns.

    Unlike Spark's inference, dates stay strings because the files mix day and month precision, and
    integers use one width regardless of magnitude. Numbers with leading zeros stay strings.
    """

    def all_match_type(col: Column, type_name: str) -> Column:
        is_valid = (
            col.rlike(_CELL_TYPE_PATTERNS[type_name])
            & col.try_cast(type_name).isNotNull()
        )
        return bool_and(col.isNull() | is_valid)

    def infer_column_type(name: str) -> Column:
        col = df[f"`{name}`"]
        candidates = (
            when(all_match_type(col, type_name), type_name)
            for type_name in _CELL_TYPE_PATTERNS
        )
        return when(F.count(col) > 0, coalesce(*candidates, lit("string")))

    types = df.agg(*map(infer_column_type, df.columns)).first()
    return {name: type_name for name, type_name in zip(df.columns, types) if type_name}


def _parse_csv(data: bytes, schema: pa.Schema | None = None) -> pa.Table:
    return pyarrow.csv.read_csv(
        pa.BufferReader(data),
        pyarrow.csv.ReadOptions(use_threads=False, block_size=len(data) + 1),
        pyarrow.csv.ParseOptions(newlines_in_values=True),
        pyarrow.csv.ConvertOptions(
            column_types=schema, null_values=[""], strings_can_be_null=True
        ),
    )


def _read_header(reader: io.BufferedReader) -> tuple[list[str], bytes]:
    """Return a file's column names and raw header line."""
    line = (
        read_byte_range(
            reader, 0, find_record_end(reader, 0, in_quotes=False)
        ).removesuffix(b"\n")
        + b"\n"
    )
    return _parse_csv(line).column_names, line


def _compute_splits(listing: DataFrame, root: str, split_bytes: int) -> DataFrame:
    """Split the listed files into byte ranges and flag boundaries that fall inside a quoted field.

    An offset is inside a quoted field if and only if an odd number of quotes precede it. Quotes in
    a file's last range do not need to be counted.
    """

    def count_quotes(file: pa.NativeFile, split: dict) -> Iterator[tuple]:
        start, end = split["start"], split["end"]
        quote_count = (
            read_byte_range(file, start, end).count(b'"') if end < split["size"] else 0
        )
        yield split[FILE_PATH], start, end, quote_count

    cumulative_quotes = F.sum("quotes").over(
        Window.partitionBy(FILE_PATH).orderBy("start")
    )
    splits_df = map_files(
        compute_byte_ranges(listing, split_bytes),
        root,
        count_quotes,
        _QUOTE_COUNT_SCHEMA,
    )
    quotes_before = {
        "quoted_start": cumulative_quotes - F.col("quotes"),
        "quoted_end": cumulative_quotes,
    }
    return splits_df.withColumns(
        {name: count % 2 == 1 for name, count in quotes_before.items()}
    )
