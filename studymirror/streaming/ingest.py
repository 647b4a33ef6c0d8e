"""Streaming ingestion that parses incoming JSON files and splits documents into components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from studymirror.functions.documents import peek_version_stamp
from studymirror.functions.json_values import as_text
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.components import with_components
from studymirror.schema import CORE, DERIVED, ENVELOPE, KEY, STAMP
from studymirror.sources.folders import FILE_PATH, read_files
from studymirror.sources.json_files import (
    RECORD_NUMBER,
    explode_records,
    is_json_file,
    parse_files,
)
from studymirror.sources.tables import read_parquet
from studymirror.streaming.runner import FILES_PER_BATCH, start

_RECORD_COLUMNS = (FILE_PATH, RECORD_NUMBER, KEY, STAMP, CORE.column, DERIVED.column)
_SCHEMA = (
    f"{FILE_PATH} string, {RECORD_NUMBER} int, {KEY} string, {STAMP} string, "
    f"{CORE.column} string, {DERIVED.column} string, layout string, outcome string"
)


def stream_notified_files(
    spark: SparkSession,
    input_path: str,
    notices_path: str,
    notices_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the ``.json`` files under ``input_path`` as their upload notifications arrive.

    The uploader signals completed uploads by writing a text file of their relative paths to
    ``notices_path``. This avoids reading partially written files and listing the directory tree,
    which would get slower as files accumulate.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", notices_per_batch)
    return read_files(
        reader.text(notices_path).toDF(FILE_PATH).filter(is_json_file()), input_path
    )


def start_ingest(
    files_df: DataFrame,
    output_path: str,
    layout: DocumentLayout = STUDY_LAYOUT,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that splits records into components and appends them to a Parquet table.

    ``files_df`` is a stream with ``file_path`` and ``content`` columns. Rejected files go to a
    separate partition of the same sink, so a single pass writes both outputs exactly once.
    """
    records_df = explode_records(
        parse_files(files_df.filter(is_json_file()), layout), keep_rejected=True
    )
    outcome = when(col(RECORD_NUMBER).isNull(), "rejected").otherwise("loaded")
    output_df = (
        with_components(records_df, layout)
        .withColumn(STAMP, as_text(peek_version_stamp(col(ENVELOPE), layout)))
        .select(*_RECORD_COLUMNS, "layout", outcome.alias("outcome"))
    )
    writer = output_df.writeStream.format("parquet").partitionBy("outcome")
    return start(writer.option("path", f"{output_path}/rows"), output_path, every)


def read_ingested_records(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the records ingested so far."""
    return _read_by_outcome(spark, output_path, "loaded").select(*_RECORD_COLUMNS)


def read_quarantined_files(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the path and rejection reason of each file quarantined so far."""
    rejected_df = _read_by_outcome(spark, output_path, "rejected")
    return rejected_df.select(FILE_PATH, col("layout").alias("reason"))


def _read_by_outcome(spark: SparkSession, output_path: str, outcome: str) -> DataFrame:
    return read_parquet(spark, _SCHEMA, f"{output_path}/rows").filter(
        col("outcome") == outcome
    )
