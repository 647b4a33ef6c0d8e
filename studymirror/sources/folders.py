"""List and read a directory tree of small files on the executors.

Spark's built-in readers hold the full listing on the driver and silently skip empty files and names
starting with ``_`` or ``.``. Neither is acceptable for a load that must account for every file.
"""

import os
import posixpath
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import chain, starmap

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import bool_or, lit
from pyspark.sql.pandas.types import from_arrow_schema

from studymirror.errors import MissingInputError
from studymirror.runtime import task_count
from studymirror.sources.arrow import to_batches
from studymirror.sources.filesystem import Location
from studymirror.sources.scratch import materialize

FILE_PATH = "file_path"
CONTENT = "content"

_ENTRY_SCHEMA = pa.schema(
    {
        FILE_PATH: pa.string(),
        "is_folder": pa.bool_(),
        "size": pa.int64(),
        "modified": pa.int64(),
    }
)
_FILE_SCHEMA = pa.schema({FILE_PATH: pa.string(), CONTENT: pa.binary()})


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List all files under ``folder`` with their relative ``file_path``, ``size`` and ``modified`` time.

    The tree is traversed breadth-first, listing the folders at each level in parallel. Tasks emit
    their entries in batches.
    """
    uri = folder_uri(spark, folder)

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = task_filesystem(uri)
        paths = (path for batch in batches for path in batch[FILE_PATH].to_pylist())
        return to_batches(
            (e for path in paths for e in _entries(filesystem, root, path)),
            _ENTRY_SCHEMA,
        )

    folders = spark.range(1, numPartitions=1).select(lit("").alias(FILE_PATH))
    levels = []
    while True:
        observation = Observation()
        listing = folders.mapInArrow(list_entries, from_arrow_schema(_ENTRY_SCHEMA))
        levels.append(
            materialize(
                listing.observe(observation, bool_or("is_folder").alias("folder"))
            )
        )
        if not observation.get["folder"]:
            return (
                reduce(DataFrame.union, levels).where("NOT is_folder").drop("is_folder")
            )
        folders = _repartition_listing(levels[-1].where("is_folder").select(FILE_PATH))


def read_files(listing: DataFrame, folder: str) -> DataFrame:
    """Return each listed file's ``file_path`` and binary ``content``. The listing may be a stream."""

    def read_content(file: pa.NativeFile, entry: dict) -> Iterator[tuple]:
        yield entry[FILE_PATH], file.readall()

    return map_files(listing.select(FILE_PATH), folder, read_content, _FILE_SCHEMA)


def map_files(
    listing: DataFrame,
    folder: str,
    read_rows: Callable[[pa.NativeFile, dict], Iterable[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Open each listed ``file_path`` and return the rows produced by ``read_rows(file, entry)``."""

    def read_batches(files: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
        return to_batches(chain.from_iterable(starmap(read_rows, files)), schema)

    return _map_open_files(listing, folder, read_batches, schema)


def map_file_batches(
    listing: DataFrame,
    folder: str,
    read_batches: Callable[[pa.NativeFile, dict], Iterable[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Like ``map_files``, but for a reader that returns Arrow record batches."""
    return _map_open_files(
        listing,
        folder,
        lambda files: chain.from_iterable(starmap(read_batches, files)),
        schema,
    )


def folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the resolved URI of an existing folder, for use with ``task_filesystem``."""
    location = Location(spark, folder)
    if not location.exists():
        raise MissingInputError(f"There is no folder {folder}")
    return location.resolved()


def task_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop URI, for use inside a Python worker."""
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def safe_join_path(root: str, relative_path: str) -> str:
    """Join an untrusted relative path to ``root``, rejecting path traversal."""
    if relative_path.startswith("/") or ".." in relative_path.split("/"):
        raise ValueError(f"{relative_path} does not lie below {root}")
    return posixpath.normpath(posixpath.join(root, relative_path))


def _map_open_files(
    listing: DataFrame, folder: str, read: Callable, schema: pa.Schema
) -> DataFrame:
    uri = folder_uri(listing.sparkSession, folder)

    def open_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        filesystem, root = task_filesystem(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with filesystem.open_input_file(
                safe_join_path(root, entry[FILE_PATH])
            ) as file:
                yield file, entry

    repartitioned = _repartition_listing(listing)
    return repartitioned.mapInArrow(
        lambda batches: read(open_files(batches)), from_arrow_schema(schema)
    )


def _repartition_listing(listing: DataFrame) -> DataFrame:
    """Repartition a listing across many tasks, regardless of the size of the listing itself."""
    return listing.repartition(task_count(listing.sparkSession), *listing.columns)


def _entries(filesystem: FileSystem, root: str, path: str) -> Iterator[tuple]:
    """Yield a folder's direct children. Only locally mounted folders can be listed lazily."""
    if isinstance(filesystem, LocalFileSystem):
        for entry in os.scandir(safe_join_path(root, path)):
            stat = entry.stat()
            yield posixpath.join(
                path, entry.name
            ), entry.is_dir(), stat.st_size, stat.st_mtime_ns
    else:
        for info in filesystem.get_file_info(FileSelector(safe_join_path(root, path))):
            is_folder = info.type == FileType.Directory
            yield posixpath.join(
                path, info.base_name
            ), is_folder, info.size, info.mtime_ns
