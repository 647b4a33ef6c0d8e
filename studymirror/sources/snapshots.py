"""Read and write snapshots, partitioned by key prefix and sorted by key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from studymirror.errors import MissingInputError
from studymirror.schema import BUCKET, DOCUMENT, KEY
from studymirror.sources.archives import ARCHIVE
from studymirror.sources.folders import FILE_PATH
from studymirror.sources.json_files import RECORD_NUMBER
from studymirror.sources.versioned import NO_COMMIT, VersionedFolder

ORIGIN_COLUMNS = (ARCHIVE, FILE_PATH, RECORD_NUMBER)
STORED_SNAPSHOT_SCHEMA = (
    f"{KEY} string, {DOCUMENT} string, {ARCHIVE} string, {FILE_PATH} string, "
    f"{RECORD_NUMBER} int, {BUCKET} string"
)


def write_buckets(records_df: DataFrame, folder: str) -> None:
    """Write records to ``bucket=<prefix>`` partitions, sorted by id across each partition's files.

    Range partitioning balances the tasks and spreads a skewed bucket over many files. The origin
    columns break ties, so even a single hot key is split. Spark samples ``records_df`` to choose
    the range boundaries, so it should be cached.
    """
    origin_columns = [name for name in ORIGIN_COLUMNS if name in records_df.columns]
    sort_keys = (col(BUCKET), asc_nulls_last(KEY))
    partitioned_df = records_df.select(
        KEY, DOCUMENT, *origin_columns, BUCKET
    ).repartitionByRange(*sort_keys, *origin_columns)
    partitioned_df.sortWithinPartitions(*sort_keys).write.parquet(
        folder, partitionBy=BUCKET
    )


def read_snapshot(snapshots: VersionedFolder) -> DataFrame:
    """Read the latest published snapshot, including each document's origin and bucket."""
    if snapshots.latest() is NO_COMMIT:
        raise MissingInputError(f"No snapshot has been built in {snapshots.path}")
    return snapshots.read(STORED_SNAPSHOT_SCHEMA)
