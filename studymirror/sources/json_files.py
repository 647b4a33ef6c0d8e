"""Parse downloaded JSON files into documents with strict validation.

A file contains either a single document or one document per non-blank line. The functions here
take a DataFrame of ``file_path`` and ``content``, read from a folder, archives or a stream.
"""

import io
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    inline,
    is_valid_utf8,
    lit,
    posexplode,
    posexplode_outer,
    raise_error,
    regexp_extract_all,
    row_number,
    split,
    substring_index,
    transform,
    when,
)

from studymirror.errors import MalformedInputError
from studymirror.functions.columns import evaluate_once, let, record
from studymirror.functions.json_trees import load_document
from studymirror.functions.json_values import parse_document, strip, text_at
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.runtime import cached, repartition_small_input
from studymirror.schema import BUCKET, DOCUMENT, KEY
from studymirror.sources.folders import CONTENT, FILE_PATH, list_files, map_files
from studymirror.sources.pieces import (
    SPLIT_BYTES,
    compute_byte_ranges,
    read_byte_range,
    find_record_end,
)
from studymirror.sources.scratch import materialize, scratch_folder

RECORD_NUMBER = "record_number"
EMPTY = "empty"
MALFORMED = "malformed"
OVERSIZE = "oversize"
SPLIT_INDEX = "piece"

# Maximum size of a Spark variant value.
MAX_DOCUMENT_BYTES = 128 * 1024 * 1024
MAX_FILES_IN_MESSAGE = 1000

_SPLIT_SCHEMA = pa.schema(
    {FILE_PATH: pa.string(), SPLIT_INDEX: pa.int64(), CONTENT: pa.binary()}
)
_BLANK_LINE_PATTERN = r"\A[ \t\r]*\z"


def file_name() -> Column:
    """Return the last segment of ``file_path``."""
    return substring_index(FILE_PATH, "/", -1)


def is_json_file() -> Column:
    """Check whether ``file_path`` ends in ``.json``."""
    return col(FILE_PATH).endswith(".json")


def is_build_input(layout: DocumentLayout = STUDY_LAYOUT) -> Column:
    """Check whether a file is a snapshot input: one folder deep and named ``<bucket>...json``."""
    return col(FILE_PATH).rlike(rf"\A[^/]+/(?:{layout.bucket_pattern})[^/]*\.json\z")


def read_file_splits(
    listing_df: DataFrame, folder: str, piece_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the ``content`` of listed files, splitting large JSON Lines files at line boundaries.

    ``piece`` orders a file's splits and is null for unsplit files. After ``parse_files``, pass
    the rows through ``with_file_verdicts``. A file is treated as JSON Lines if its first non-blank
    line is a document. Any other file larger than ``MAX_DOCUMENT_BYTES`` has null content.
    """

    def read_split(file: pa.NativeFile, entry: dict) -> Iterator[tuple]:
        path = entry[FILE_PATH]
        size = entry["size"]
        start = entry["start"]
        reader = io.BufferedReader(file)
        if size > piece_bytes and _is_document(_read_first_nonblank_line(reader)):
            aligned_start = find_record_end(reader, start) if start else 0
            yield path, start, read_byte_range(
                reader, aligned_start, find_record_end(reader, entry["end"])
            )
        elif start == 0:
            yield path, None, (
                read_byte_range(reader, 0, size) if size <= MAX_DOCUMENT_BYTES else None
            )

    return map_files(
        compute_byte_ranges(listing_df, piece_bytes), folder, read_split, _SPLIT_SCHEMA
    )


def iter_json_splits(stream: BinaryIO, size: int, piece_bytes: int) -> Iterator[tuple]:
    """Yield ``(piece, content)`` for each split of a non-seekable stream."""
    first_line = _read_first_nonblank_line(stream) if size > piece_bytes else b""
    if not _is_document(first_line):
        yield None, first_line + stream.read() if size <= MAX_DOCUMENT_BYTES else None
        return
    yield 0, first_line
    yield from enumerate(
        iter(lambda: stream.read(piece_bytes) + stream.readline(), b""), start=1
    )


def parse_files(
    files_df: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Replace each file's content with its detected ``layout`` and ``records`` of key and text.

    The layout is ``document``, ``lines``, ``empty``, ``oversize`` or ``malformed``. A single
    invalid line makes the file malformed. Only the first two layouts have records.
    """
    text = col(CONTENT).cast("string")
    whole_record = col("whole")
    records = col("found")
    lines = F.filter(split(text, "\n"), lambda line: ~line.rlike(_BLANK_LINE_PATTERN))
    line_records = transform(lines, lambda line: _record(line, layout))
    is_unsplit = (
        col(SPLIT_INDEX).isNull() if SPLIT_INDEX in files_df.columns else lit(True)
    )
    parsed_df = evaluate_once(files_df, whole=when(is_unsplit, _record(text, layout)))
    parsed_df = evaluate_once(
        parsed_df,
        found=when(whole_record.isNull(), line_records).otherwise(array(whole_record)),
    )

    is_valid = is_valid_utf8(text) & forall(records, lambda x: x.isNotNull())
    file_layout = (
        when(whole_record.isNotNull(), "document")
        .when(F.size(records) > 0, "lines")
        .otherwise(EMPTY)
    )
    return parsed_df.select(
        *files_df.drop(CONTENT).columns,
        when(is_valid, file_layout)
        .when(text.isNull(), OVERSIZE)
        .otherwise(MALFORMED)
        .alias("layout"),
        when(is_valid, records).otherwise(array()).alias("records"),
    )


def with_file_verdicts(parsed_df: DataFrame) -> DataFrame:
    """Assign each parsed split its file-level layout and record offset (``records_before``).

    A rejected file is reduced to one row. ``parsed_df`` is read twice, so it should be cached.
    """
    unsplit_df = parsed_df.filter(col(SPLIT_INDEX).isNull()).withColumn(
        "records_before", lit(0)
    )
    splits_df = parsed_df.filter(col(SPLIT_INDEX).isNotNull())
    if splits_df.count() == 0:
        return unsplit_df
    file_window = Window.partitionBy(FILE_PATH)
    record_count = F.size("records")
    file_layout = (
        when(bool_or(col("layout") == MALFORMED).over(file_window), MALFORMED)
        .when(F.sum(record_count).over(file_window) == 0, EMPTY)
        .otherwise("lines")
    )
    offset = (
        (F.sum(record_count).over(file_window.orderBy(SPLIT_INDEX)) - record_count)
        .cast("int")
        .alias("records_before")
    )
    metadata_df = materialize(
        splits_df.select(FILE_PATH, SPLIT_INDEX, file_layout.alias("layout"), offset)
    )
    is_valid = col("layout") == "lines"
    joined_df = splits_df.drop("layout").join(metadata_df, [FILE_PATH, SPLIT_INDEX])
    filtered_df = joined_df.filter(is_valid | (col(SPLIT_INDEX) == 0))
    return unsplit_df.unionByName(
        filtered_df.withColumn("records", when(is_valid, col("records")))
    )


def explode_records(parsed_df: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Explode parsed files into one row per record, numbered from 1 within each file.

    With ``keep_rejected``, a file without records produces one row with a null record number.
    """
    explode = posexplode_outer if keep_rejected else posexplode
    file_columns = parsed_df.drop("records", "records_before", SPLIT_INDEX).columns
    offset = col("records_before") if "records_before" in parsed_df.columns else 0
    record_number = (col("index") + offset + 1).alias(RECORD_NUMBER)
    records_df = parsed_df.select("*", explode("records").alias("index", "record"))
    return records_df.select(*file_columns, record_number, "record.*")


@contextmanager
def strict_records(
    contents: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> Iterator[DataFrame]:
    """Yield ``explode_records`` output for file splits, caching the parse within the context.

    Raises ``MalformedInputError`` if any file is malformed or oversize. The error includes a
    DataFrame of all such files.
    """
    with cached(parse_files(contents, layout)) as splits_df:
        files_df = with_file_verdicts(splits_df)
        source_columns = files_df.drop(
            SPLIT_INDEX, "layout", "records", "records_before"
        ).columns[::-1]
        invalid_df = files_df.filter(col("layout").isin(MALFORMED, OVERSIZE)).select(
            *source_columns, "layout"
        )
        if count := invalid_df.count():
            path = scratch_folder(contents.sparkSession, "unreadable_files")
            invalid_df = materialize(invalid_df, path)
            name_rows = (
                invalid_df.orderBy(*source_columns)
                .select(concat_ws(" in ", *source_columns))
                .take(MAX_FILES_IN_MESSAGE)
            )
            file_list = "".join(f"\n  {name}" for (name,) in name_rows)
            raise MalformedInputError(
                f"{count} unreadable file(s), listed at {path}:{file_list}", invalid_df
            )
        yield explode_records(files_df)


def materialize_strict_records(
    contents: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Materialize the output of ``strict_records`` in scratch space."""
    with strict_records(contents, layout) as records_df:
        return materialize(records_df)


def read_json_folder(
    spark: SparkSession, folder: str, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Read a snapshot from all ``.json`` files under a folder, regardless of indentation.

    Any invalid file fails the read.
    """
    contents = read_file_splits(
        list_files(spark, folder).filter(is_json_file()), folder
    )
    return materialize_strict_records(contents, layout).select(KEY, DOCUMENT)


def validate_files(
    files_df: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Return a validation result per file, flagging those that would fail a snapshot build."""
    is_selected = is_build_input(layout)
    return parse_files(repartition_small_input(files_df), layout).select(
        FILE_PATH,
        is_selected.alias("selected"),
        "layout",
        F.size("records").alias("records"),
        F.size(F.filter("records", lambda x: x[KEY].isNull())).alias("keyless"),
        (is_selected & (col("layout") == MALFORMED)).alias("blocks_build"),
    )


def prefix_buckets(
    files_df: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Return the file count and sort position of each bucket prefix found anywhere in file names."""
    prefixes = regexp_extract_all(file_name(), lit(layout.bucket_pattern), 0)
    # The pattern bounds the size of the unpartitioned window: 10,000 rows for a four-digit prefix.
    return (
        files_df.select(F.explode(array_distinct(prefixes)).alias(BUCKET))
        .groupBy(BUCKET)
        .agg(F.count("*").alias("files"))
        .withColumn("position", row_number().over(Window.orderBy(BUCKET)))
    )


def read_json_lines(
    spark: SparkSession, path: str, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Read a snapshot in parallel from JSON Lines files of any size, failing on an invalid line."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value", "_metadata.file_path"
    )
    error_message = concat(
        lit("A line of "), col("file_path"), lit(" is not one JSON object")
    )
    parsed_record = coalesce(_record(col("value"), layout), raise_error(error_message))
    return lines_df.filter(~col("value").rlike(_BLANK_LINE_PATTERN)).select(
        inline(array(parsed_record))
    )


def write_json_lines(documents: DataFrame, path: str) -> None:
    """Write one document per line. Expects canonical text, which contains no line breaks."""
    documents.select(DOCUMENT).write.text(path)


def _read_first_nonblank_line(stream: BinaryIO) -> bytes:
    """Read the first non-blank line, up to ``MAX_DOCUMENT_BYTES``."""
    while (line := stream.readline(MAX_DOCUMENT_BYTES)) and not line.strip(b" \t\r\n"):
        pass
    return line


def _is_document(line: bytes) -> bool:
    return load_document(line.decode(errors="replace")) is not None


def _record(text: Column, layout: DocumentLayout) -> Column:
    """Return a struct of key and stripped text, or null if the text is not a valid document."""

    def build_record(document: Column) -> Column:
        fields = {KEY: text_at(document, layout.key_path), DOCUMENT: strip(text)}
        return when(document.isNotNull(), record(**fields))

    return let(parse_document(text), build_record)
