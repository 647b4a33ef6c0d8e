"""Collect and log a job's small summary reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from studymirror.runtime import run_concurrently

LOG = logging.getLogger("studymirror")


def log_reports(spark: SparkSession, **reports: DataFrame) -> dict[str, list[dict]]:
    """Collect reports concurrently, log them and return their rows keyed by report name."""
    results = run_concurrently(spark, *(df.collect for df in reports.values()))
    rows_by_report = {
        name: [row.asDict() for row in rows] for name, rows in zip(reports, results)
    }
    for name, rows in rows_by_report.items():
        for row in rows:
            LOG.info(
                "%s: %s",
                name,
                ", ".join(f"{key}={value}" for key, value in row.items()),
            )
    return rows_by_report
