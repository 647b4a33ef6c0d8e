"""Read zip archives in parallel, regardless of how members are distributed across them.

A zip file ends with a central directory of member offsets, which one task per archive streams.
Members are then partitioned by contiguous byte range, so even a single huge archive is read by the
whole cluster and is never extracted to disk.
"""

import io
import zipfile
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor
from pyspark.sql.pandas.types import from_arrow_schema

from studymirror.runtime import task_count
from studymirror.sources.arrow import to_batches
from studymirror.sources.folders import (
    CONTENT,
    FILE_PATH,
    folder_uri,
    list_files,
    map_files,
    task_filesystem,
)
from studymirror.sources.json_files import SPLIT_INDEX, iter_json_splits
from studymirror.sources.pieces import SPLIT_BYTES
from studymirror.sources.zip_directory import (
    ZipEntry,
    open_member,
    read_central_directory,
)

ARCHIVE = "archive"
RUN_BYTES = 1024 * 1024

_MEMBER_SCHEMA = pa.schema(
    {
        ARCHIVE: pa.string(),
        FILE_PATH: pa.string(),
        **dict.fromkeys(ZipEntry._fields[1:], pa.int64()),
    }
)
_CONTENT_SCHEMA = pa.schema(
    {
        ARCHIVE: pa.string(),
        FILE_PATH: pa.string(),
        SPLIT_INDEX: pa.int64(),
        CONTENT: pa.binary(),
    }
)

# Marker and checksum files that Hadoop creates when copying or writing data.
_METADATA_FILE_PATTERN = r"(?:\A|/)(?:_SUCCESS|\.[^/]*\.crc)\z"


def read_archives(spark: SparkSession, folder: str, predicate: Column) -> DataFrame:
    """Read the members whose ``file_path`` matches ``predicate`` from all archives in ``folder``."""
    return read_members(
        list_members(list_archives(spark, folder), folder).where(predicate), folder
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List a download's archives: all non-metadata files under ``folder``, regardless of extension."""
    return list_files(spark, folder).where(
        ~col(FILE_PATH).rlike(_METADATA_FILE_PATTERN)
    )


def list_members(archives: DataFrame, folder: str) -> DataFrame:
    """List central directory entries: ``archive``, the member's ``file_path`` and its zip metadata.

    Filter the result before calling ``read_members``; excluded members are never read.
    """

    def read_directory(file: pa.NativeFile, archive: dict) -> Iterator[tuple]:
        name = archive[FILE_PATH]
        try:
            for entry in read_central_directory(io.BufferedReader(file, RUN_BYTES)):
                if not entry.file_path.endswith("/"):
                    yield name, *entry
        except zipfile.BadZipFile as error:
            raise zipfile.BadZipFile(f"{name}: {error}") from error

    return map_files(archives.select(FILE_PATH), folder, read_directory, _MEMBER_SCHEMA)


def read_members(
    members: DataFrame,
    folder: str,
    run_bytes: int = RUN_BYTES,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Return each member's ``archive``, ``file_path`` and CRC-validated binary ``content``.

    A large JSON Lines member is split into multiple rows, as in ``read_file_splits``.
    """
    spark = members.sparkSession
    uri = folder_uri(spark, folder)

    def read_member_splits(
        file: BinaryIO, name: str, entries: Iterator[dict]
    ) -> Iterator[tuple]:
        for entry in (ZipEntry(*map(row.get, ZipEntry._fields)) for row in entries):
            for split in iter_json_splits(
                open_member(file, entry), entry.file_size, piece_bytes
            ):
                yield name, entry.file_path, *split

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = task_filesystem(uri)
        member_rows = (entry for batch in batches for entry in batch.to_pylist())
        for name, entries in groupby(member_rows, itemgetter(ARCHIVE)):
            with io.BufferedReader(
                filesystem.open_input_file(f"{root}/{name}"), run_bytes
            ) as file:
                yield from to_batches(
                    read_member_splits(file, name, entries), _CONTENT_SCHEMA
                )

    range_index = floor(col("header_offset") / run_bytes)
    return (
        members.repartition(task_count(spark), ARCHIVE, range_index)
        .sortWithinPartitions(ARCHIVE, "header_offset")
        .mapInArrow(read_partition, from_arrow_schema(_CONTENT_SCHEMA))
    )
