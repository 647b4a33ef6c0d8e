"""Spark session setup and tuning helpers based on cluster and input size."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_SETTING = "spark.studymirror.smallInputBytes"
DEFAULT_SMALL_INPUT_BYTES = 32 * 1024 * 1024
_UNKNOWN_SIZE = 2**63 - 1

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a call site for every column doubles the time to build the JSON expressions.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied unless set by the cluster. Zstandard stores JSON in half the space of the default codec.
PREFERRED_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName("studymirror").config(map=SESSION_SETTINGS)
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for name, value in PREFERRED_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    return spark


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions used for joins and aggregations."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return the task count for work whose size Spark cannot estimate, such as unread files."""
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of a DataFrame's inputs. Unknown sizes count as Long.MaxValue."""
    return sum(_input_sizes(rows))


def known_input_bytes(rows: DataFrame) -> int:
    """Like ``estimate_input_bytes``, but exclude inputs of unknown size."""
    return sum(size for size in _input_sizes(rows) if size < _UNKNOWN_SIZE)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    JSON compresses about tenfold, so a file that Spark reads as one split can keep a core busy for
    seconds. Large inputs have enough splits and are not shuffled.
    """
    threshold = rows.sparkSession.conf.get(
        SMALL_INPUT_SETTING, str(DEFAULT_SMALL_INPUT_BYTES)
    )
    if estimate_input_bytes(rows) >= int(threshold):
        return rows
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame to executor disks and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def _input_sizes(rows: DataFrame) -> list[int]:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    ]
