"""Keep a mirror up to date as complete downloads arrive.

A sync deletes studies missing from its download, so it must never read a partial download. The job
therefore streams completion notifications instead of documents. The downloader writes Parquet files
to ``<inbox>/documents/download_date=<date>/`` and then calls ``notify_download_complete``.
"""

import json
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from studymirror.errors import MissingInputError
from studymirror.plans.backfill import (
    DOWNLOADS_PER_PASS,
    is_pending,
    reject_late_downloads,
    sync_downloads,
)
from studymirror.plans.mirror import Mirror
from studymirror.schema import DOWNLOAD, HISTORY_SCHEMA
from studymirror.sources.filesystem import Location
from studymirror.streaming.runner import start_foreach_batch

NOTIFICATION_SCHEMA = f"{DOWNLOAD} date, documents bigint"


def notify_download_complete(
    spark: SparkSession, inbox: str, download_date: date, documents: int
) -> None:
    """Write a download's completion notification, with ``documents`` as its expected row count.

    Send notifications oldest first: a download older than the last synced one is rejected.
    """
    notification = json.dumps(
        {DOWNLOAD: download_date.isoformat(), "documents": documents}
    )
    Location(spark, f"{inbox}/notices/{download_date.isoformat()}.json").create_text(
        notification
    )


def start_download_sync(
    mirror: Mirror,
    inbox: str,
    downloads_per_batch: int = DOWNLOADS_PER_PASS,
    every: str | None = None,
) -> StreamingQuery:
    """Sync each completed download into ``mirror`` exactly once, in date order.

    Downloads that fail the version check are recorded in ``mirror.downloads`` and skipped. If a
    download's row count does not match its notification, the query fails and retries on restart.
    """
    spark = mirror.spark
    notifications_path = f"{inbox}/notices"

    def sync_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Notifications written close together can arrive out of order, so each batch covers all
        # notified downloads up to its latest date. There is one notification per date.
        (latest_date,) = batch_df.agg(F.max(DOWNLOAD)).first()
        notifications_df = spark.read.json(notifications_path, NOTIFICATION_SCHEMA)
        pending_counts = dict(
            notifications_df.filter(
                is_pending(mirror) & (col(DOWNLOAD) <= latest_date)
            ).collect()
        )
        if pending_counts:
            sync_downloads(
                mirror,
                _read_complete_downloads(spark, inbox, pending_counts),
                downloads_per_batch,
            )
        reject_late_downloads(mirror, batch_df)

    Location(spark, notifications_path).make_folder()
    reader = spark.readStream.option("maxFilesPerTrigger", downloads_per_batch)
    stream_df = reader.json(notifications_path, NOTIFICATION_SCHEMA, mode="FAILFAST")
    return start_foreach_batch(stream_df, sync_batch, mirror.path, every)


def _read_complete_downloads(
    spark: SparkSession, inbox: str, expected_counts: dict[date, int]
) -> DataFrame:
    """Read the given downloads, failing if any row count differs from the expected count."""
    reader = spark.read.schema(HISTORY_SCHEMA).option("basePath", f"{inbox}/documents")
    history_df = reader.parquet(
        *(f"{inbox}/documents/{DOWNLOAD}={day}" for day in expected_counts)
    )
    actual_counts = dict(history_df.groupBy(DOWNLOAD).count().collect())
    if mismatched_dates := [
        str(day)
        for day, count in expected_counts.items()
        if actual_counts.get(day, 0) != count
    ]:
        raise MissingInputError(
            f"Not as announced: the downloads of {', '.join(mismatched_dates)}"
        )
    return history_df
