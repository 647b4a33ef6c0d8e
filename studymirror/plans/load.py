"""Load a download into a published snapshot."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from studymirror.functions.documents import get_bucket_prefix
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.skew import with_shuffle_hint
from studymirror.runtime import cached
from studymirror.schema import BUCKET, KEY
from studymirror.sources.archives import read_archives
from studymirror.sources.folders import FILE_PATH, list_files
from studymirror.sources.json_files import (
    EMPTY,
    MALFORMED,
    OVERSIZE,
    file_name,
    explode_records,
    is_build_input,
    is_json_file,
    parse_files,
    read_file_splits,
    strict_records,
    with_file_verdicts,
)
from studymirror.sources.pieces import SPLIT_BYTES
from studymirror.sources.snapshots import write_buckets
from studymirror.sources.versioned import ROWS_PART, Commit, VersionedFolder

REJECTED = "rejected"


def build_snapshot(
    archive_folder: str,
    snapshots: VersionedFolder,
    layout: DocumentLayout = STUDY_LAYOUT,
    **properties: Any,
) -> Commit:
    """Publish the documents in a folder of zip archives, bucketed by file name.

    A sync deletes every study missing from its snapshot, so a single malformed archive member fails
    the build and leaves the previous snapshot in place.
    """
    contents = read_archives(snapshots.spark, archive_folder, is_build_input(layout))
    return _validate_and_publish(contents, snapshots, layout, **properties)


def build_snapshot_from_files(
    folder: str,
    snapshots: VersionedFolder,
    layout: DocumentLayout = STUDY_LAYOUT,
    excluded: DataFrame | None = None,
) -> Commit:
    """Publish an extracted download, with the same strict validation as ``build_snapshot``.

    A failure lists every malformed file. To skip them, pass that table of ``file_path`` values back
    as ``excluded``. A sync will then treat their studies as deleted.
    """
    listing = list_files(snapshots.spark, folder).filter(is_build_input(layout))
    if excluded is not None:
        listing = listing.join(
            with_shuffle_hint(excluded.select(FILE_PATH)), FILE_PATH, "anti"
        )
    return _validate_and_publish(read_file_splits(listing, folder), snapshots, layout)


def load_valid_records(
    folder: str,
    snapshots: VersionedFolder,
    layout: DocumentLayout = STUDY_LAYOUT,
    piece_bytes: int = SPLIT_BYTES,
) -> Commit:
    """Publish the records of all valid ``.json`` files under a folder, bucketed by key.

    Empty, malformed and oversize files are listed in the same commit; see ``read_rejected_files``.
    """
    listing = list_files(snapshots.spark, folder).filter(is_json_file())
    folders = snapshots.new_folders(ROWS_PART, REJECTED)
    with cached(
        parse_files(read_file_splits(listing, folder, piece_bytes), layout)
    ) as splits:
        files = with_file_verdicts(splits)
        rejected = files.filter(col("layout").isin(EMPTY, MALFORMED, OVERSIZE))
        rejected.select(FILE_PATH, col("layout").alias("reason")).write.parquet(
            folders[REJECTED]
        )
        records = explode_records(files).withColumn(
            BUCKET, get_bucket_prefix(col(KEY), layout)
        )
        write_buckets(records, folders[ROWS_PART])
    return snapshots.commit(folders)


def read_rejected_files(snapshots: VersionedFolder) -> DataFrame:
    """Return the files rejected by the latest load, each with its rejection reason."""
    return snapshots.read(f"{FILE_PATH} string, reason string", REJECTED)


def _validate_and_publish(
    contents: DataFrame,
    snapshots: VersionedFolder,
    layout: DocumentLayout,
    **properties: Any,
) -> Commit:
    folders = snapshots.new_folders(ROWS_PART)
    with strict_records(contents, layout) as records:
        write_buckets(
            records.withColumn(BUCKET, get_bucket_prefix(file_name(), layout)),
            folders[ROWS_PART],
        )
    return snapshots.commit(folders, **properties)
