"""Versioned tables, each storing one component of every study and the stamp of its last write."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from studymirror.errors import MirrorError
from studymirror.operators.keys import greatest_per_key
from studymirror.operators.merge import merge_feed
from studymirror.runtime import shuffle_partitions, known_input_bytes
from studymirror.schema import KEY, STAMP, Component
from studymirror.sources.filesystem import Location
from studymirror.sources.tables import read_parquet
from studymirror.sources.versioned import NO_COMMIT, ROWS_PART, Commit, VersionedFolder

# Commits a staged change, recording its keyword arguments as commit properties.
PendingCommit = Callable[..., Commit]

# One task reads and writes a whole bucket, so the bucket count doubles when buckets exceed this.
MAX_BUCKET_BYTES = 256 * 1024 * 1024
# Table property that records the sort order of the data files.
SORT_ORDER_KEY = "sort-order"


class StoredTable:
    """A versioned table of id, text and stamp.

    Two commit properties describe the data files: ``settled`` if they are known to contain exactly
    one row per non-null id, and ``buckets`` if they are bucketed by id.
    """

    def __init__(self, spark: SparkSession, path: str, component: Component) -> None:
        self.spark = spark
        self.component = component
        self.versions = VersionedFolder(spark, path)
        self.schema = f"{KEY} string, {component.column} string, {STAMP} string"
        self._name_file = Location(spark, f"{path}/catalog_name")

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if self.versions.latest() is NO_COMMIT:
            self.versions.publish(self.raw_rows(), after=NO_COMMIT, settled=True)

    def is_settled(self) -> bool:
        """Check whether the latest version is known to have no null or duplicate ids."""
        return bool(self.versions.latest().properties.get("settled"))

    def last_change_set(self) -> str | None:
        """Return the id of the change set that produced the current data, if any.

        Maintenance commits are skipped because they do not change the data.
        """
        commit = self.versions.latest()
        while "maintenance" in commit.properties:
            commit = self.versions.get(commit.number - 1)
        return commit.properties.get("change_set")

    def raw_rows(self, commit: Commit | None = None) -> DataFrame:
        """Read all rows of a version (the latest by default) without deduplicating."""
        commit = commit or self.versions.latest()
        if "buckets" not in commit.properties:
            return read_parquet(self.spark, self.schema, *commit.folders.values())
        with _temp_external_table(self.spark) as name:
            self._declare(name, commit)
            return self.spark.table(name)

    def rows(self) -> DataFrame:
        """Return one row per id. For adopted files, drop null ids and keep the greatest text."""
        return (
            self.raw_rows() if self.is_settled() else greatest_per_key(self.raw_rows())
        )

    def new_folder(self) -> str:
        """Return a unique output path for a new table version."""
        return self.versions.new_folders(ROWS_PART)[ROWS_PART]

    def bucket_count(self, incoming_bytes: int) -> int:
        """Return the bucket count for the next version, increasing the current count if needed."""
        current = self.versions.latest()
        current_bytes = known_input_bytes(
            read_parquet(self.spark, self.schema, *current.folders.values())
        )
        num_buckets = max(
            current.properties.get("buckets", 1), shuffle_partitions(self.spark)
        )
        while num_buckets * MAX_BUCKET_BYTES < max(current_bytes, incoming_bytes):
            num_buckets *= 2
        return num_buckets

    def stage_merge(self, feed_df: DataFrame) -> PendingCommit:
        """Stage a merge of ``feed_df``. The pending commit fails if another writer commits first."""
        base = self.versions.latest()
        folder = self.new_folder()
        target_df = self.raw_rows(base)
        num_buckets = self.bucket_count(known_input_bytes(feed_df))
        if not base.properties.get("settled"):
            target_df = greatest_per_key(target_df)
        merged_df = merge_feed(target_df, feed_df, self.component)
        # The join preserves the table's bucketing unless the session has more shuffle partitions.
        if num_buckets != max(
            base.properties.get("buckets", 1), shuffle_partitions(self.spark)
        ):
            merged_df = merged_df.repartition(num_buckets, KEY)
        return partial(
            self.commit,
            folder,
            after=base,
            **write_bucketed_by_id(merged_df, folder, num_buckets),
        )

    def commit(self, folder: str, **options: Any) -> Commit:
        """Commit a staged version and refresh the table's catalog entry, if registered."""
        commit = self.versions.commit({ROWS_PART: folder}, **options)
        self.refresh_catalog()
        return commit

    def register(self, name: str) -> None:
        """Register the table in the catalog as ``name``, sorted by id. Later commits refresh it."""
        if self.spark.catalog.tableExists(name) or self.catalog_name():
            raise MirrorError(
                f"{name} is taken, or {self.component.table} has a name already"
            )
        base = self.versions.latest()
        if "buckets" not in base.properties:
            folder = self.new_folder()
            num_buckets = self.bucket_count(0)
            properties = write_bucketed_by_id(
                self.rows().repartition(num_buckets, KEY), folder, num_buckets
            )
            self.commit(folder, after=base, maintenance="register", **properties)
        self._name_file.create_text(name)
        self.refresh_catalog()

    def catalog_name(self) -> str | None:
        """Return the table's name in the catalog, or None if it is not registered."""
        return self._name_file.read_text() if self._name_file.exists() else None

    def refresh_catalog(self) -> None:
        """Point the table's catalog entry, if it has one, at the latest version."""
        if not (name := self.catalog_name()):
            return
        commit = self.versions.latest()
        if self.spark.catalog.tableExists(name):
            folder = _get_catalog_location(self.spark, name)
            if folder == commit.folders[ROWS_PART]:
                return
            if not folder.startswith(f"{self.versions.path}/data/"):
                raise MirrorError(
                    f"{name} has become another table than {self.versions.path}"
                )
            self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": name})
        self._declare(name, commit)

    def _declare(self, name: str, commit: Commit) -> None:
        num_buckets = commit.properties.get("buckets")
        bucket_clause = (
            f"CLUSTERED BY ({KEY}) SORTED BY ({KEY}) INTO {num_buckets} BUCKETS"
            if num_buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IDENTIFIER({{name}}) ({self.schema}) USING parquet {bucket_clause} "
            f"LOCATION {{folder}} TBLPROPERTIES ('{SORT_ORDER_KEY}' = '{KEY}')",
            name=name,
            folder=commit.folders[ROWS_PART],
        )


def write_bucketed_by_id(
    df: DataFrame, folder: str, num_buckets: int, *partition_by: str
) -> Mapping[str, Any]:
    """Write rows with unique ids, bucketed and sorted by id, and return their commit properties.

    ``df`` should already be hash-partitioned by id into ``num_buckets`` partitions, which then map
    directly to bucket files. The next diff and merge can join the table without shuffling it.
    """
    writer = df.write.partitionBy(*partition_by).bucketBy(num_buckets, KEY).sortBy(KEY)
    with _temp_external_table(df.sparkSession) as name:
        writer.saveAsTable(name, format="parquet", path=folder)
    return {"settled": True, "buckets": num_buckets}


def read_bucketed_by_id(
    spark: SparkSession, schema: str, folder: str, num_buckets: int
) -> DataFrame:
    """Read ``write_bucketed_by_id`` output as a bucketed table, so joins on id do not shuffle it."""
    with _temp_external_table(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet "
            f"CLUSTERED BY ({KEY}) INTO {num_buckets} BUCKETS LOCATION {{folder}}",
            folder=folder,
        )
        return spark.table(name)


def get_catalog_sort_column(spark: SparkSession, name: str) -> str:
    """Return the sort column recorded in a registered table's properties."""
    query = f"SHOW TBLPROPERTIES IDENTIFIER(:name) ('{SORT_ORDER_KEY}')"
    return spark.sql(query, {"name": name}).first()["value"]


def _get_catalog_location(spark: SparkSession, name: str) -> str:
    metadata_rows = spark.sql(
        "DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    details = {row["col_name"]: row["data_type"] for row in metadata_rows}
    return str(Location(spark, details.get("Location", "/")))


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table that is dropped on exit.

    Spark only supports bucketing through the catalog. Dropping an external table does not affect
    its files or the DataFrames already created from it.
    """
    name = f"studymirror_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
