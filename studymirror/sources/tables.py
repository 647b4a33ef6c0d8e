"""Read and write plain Parquet tables. Writes never overwrite and fail if the path exists."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, lit, xxhash64

from studymirror.errors import MissingInputError
from studymirror.runtime import estimate_input_bytes
from studymirror.schema import KEY, TABLE_SCHEMAS
from studymirror.sources.filesystem import Location

TARGET_FILE_BYTES = 128 * 1024 * 1024
MIN_FILES = 8


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_parquet(spark, TABLE_SCHEMAS[name], get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir`` in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_parquet(spark: SparkSession, schema: str, *paths: str) -> DataFrame:
    """Read Parquet files with an explicit schema. The result is empty if no paths are given."""
    return spark.read.schema(schema).parquet(*paths)


def read_validated_parquet(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """Read a user-supplied Parquet path, checking that it exists and has the expected columns.

    Spark reads a missing column as nulls, and a snapshot without ids would delete every study.
    """
    if not Location(spark, path).exists():
        raise MissingInputError(f"There is no table at {path}")
    rows = read_parquet(spark, schema, path)
    actual_columns = spark.read.parquet(path).columns
    if missing_columns := [name for name in rows.columns if name not in actual_columns]:
        raise MissingInputError(
            f"The table at {path} has no column {', '.join(missing_columns)}"
        )
    return rows


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and return a DataFrame backed by the written files."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def range_partition_by_key(rows: DataFrame) -> DataFrame:
    """Range-partition and sort by id, so that output files are sorted and have disjoint id ranges.

    Assumes few rows per id. Spark samples the input to choose the range boundaries, so ``rows``
    should be cheap to compute twice.
    """
    return rows.repartitionByRange(KEY).sortWithinPartitions(KEY)


def estimate_file_count(
    rows: DataFrame, target_bytes: int = TARGET_FILE_BYTES, min_files: int = MIN_FILES
) -> int:
    """Estimate the number of output files needed to keep each near or below ``target_bytes``."""
    return max(min_files, math.ceil(estimate_input_bytes(rows) / target_bytes))


def fingerprint(rows: DataFrame) -> str:
    """Compute an order-independent checksum of the rows without shuffling them."""
    return rows.agg(fingerprint_agg(*rows.columns)).first()[0]


def fingerprint_agg(*columns: str) -> Column:
    """Return the aggregate expression that computes ``fingerprint`` over ``columns``."""
    hash_sum = F.sum(xxhash64(*columns).cast("decimal(20,0)"))
    return concat_ws(":", count("*"), coalesce(hash_sum, lit(0)))
