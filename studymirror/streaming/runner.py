"""Shared sources, triggers and idempotent sinks for the streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from studymirror.runtime import estimate_input_bytes, session_settings
from studymirror.sources.tables import read_parquet
from studymirror.sources.versioned import VersionedFolder

FILES_PER_BATCH = 1000

# Compaction thresholds: the number of appended batches, and their size relative to the base data.
MAX_APPENDED_BATCHES = 256
MAX_APPENDED_RATIO = 0.25

# State can exceed executor memory, so store it on disk in RocksDB unless the session overrides this.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: str,
    files_per_batch: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream rows from the Parquet files arriving in ``input_path``, oldest file first.

    If ``files_per_batch`` is ``None``, each micro-batch reads all available files.
    """
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(schema).options(**options).parquet(input_path)


def start(
    writer: DataStreamWriter, output_path: str, every: str | None
) -> StreamingQuery:
    """Start a query that checkpoints under ``output_path``.

    ``every`` is the trigger interval. If it is ``None``, the query processes available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{output_path}/progress")
        .trigger(**trigger)
        .start()
    )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch and its ID to ``process_batch``."""
    return start(df.writeStream.foreachBatch(process_batch), output_path, every)


def is_batch_committed(table: VersionedFolder, batch_id: int) -> bool:
    """Return whether ``table`` has committed this batch. Spark may replay the last one on restart."""
    return table.latest().properties.get("batch_id", -1) >= batch_id


def needs_compaction(table: VersionedFolder, schema: str) -> bool:
    """Return whether the appends to a latest-row-per-key table have hit a compaction threshold.

    A threshold relative to table size keeps each batch's amortized cost proportional to its size.
    """
    folders = table.current_folders()
    base_bytes, appended_bytes = (
        estimate_input_bytes(read_parquet(table.spark, schema, *paths))
        for paths in (folders[:1], folders[1:])
    )
    return (
        len(folders) > MAX_APPENDED_BATCHES
        or appended_bytes > base_bytes * MAX_APPENDED_RATIO
    )


def start_aggregate_sink(
    agg_df: DataFrame, output_path: str, every: str | None
) -> StreamingQuery:
    """Start a complete-mode query that publishes a small aggregate after every micro-batch."""
    spark = agg_df.sparkSession
    table = VersionedFolder(spark, output_path)

    def publish(batch_df: DataFrame, batch_id: int) -> None:
        # Publish replayed batches too: the aggregation state is only saved if the batch executes.
        table.publish(batch_df, batch_id=batch_id)

    # A query captures the session configuration when it starts.
    conf = {
        key: spark.conf.get(key, default)
        for key, default in ROCKSDB_STATE_STORE_CONF.items()
    }
    with session_settings(spark, conf):
        return start(
            agg_df.writeStream.outputMode("complete").foreachBatch(publish),
            output_path,
            every,
        )
