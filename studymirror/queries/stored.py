"""Queries that inspect, export or maintain the two stored tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import md5

from studymirror.operators import audits, browse, components, diff, reports
from studymirror.operators.merge import union_components
from studymirror.plans import maintenance
from studymirror.plans.trial import create_mirror_copy
from studymirror.runtime import run_concurrently
from studymirror.schema import COMPONENT, CORE, DERIVED, KEY, PAYLOAD, Component
from studymirror.sources.json_files import write_json_lines
from studymirror.sources.scratch import materialize, scratch_folder
from studymirror.sources.tables import read_table, read_tables


def table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each stored table."""
    return reports.table_stats(*_read_stored_tables(spark, data_dir))


def combine_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full outer join of the stored tables, with their hashes."""
    return diff.combine_state(*_read_stored_tables(spark, data_dir))


def state_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored ids that are null, duplicated, missing from one table or unreadable."""
    return audits.state_integrity_audit(*_read_stored_tables(spark, data_dir))


def browse_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stored study and browse term."""
    return browse.browse_terms(read_table(spark, data_dir, DERIVED.table))


def reassemble_documents(
    spark: SparkSession,
    data_dir: str,
    stamp: str = "2026-02-27",
    output: str | None = None,
) -> DataFrame:
    """Rebuild full documents from the stored tables and export them as JSON Lines."""
    documents = materialize(
        components.reassemble_documents(*_read_stored_tables(spark, data_dir), stamp)
    )
    write_json_lines(documents, output or scratch_folder(spark, "documents"))
    return documents


def renormalize_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite and return the stored rows that predate the current normalization rules."""
    return maintenance.renormalize(create_mirror_copy(spark, data_dir)).select(
        COMPONENT, KEY, PAYLOAD
    )


def compact_stored_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the tables in key order and return each row's position and payload hash."""
    tables = create_mirror_copy(spark, data_dir).tables
    run_concurrently(
        spark, *(partial(maintenance.compact, table) for table in tables.values())
    )

    def read_row_positions(component: Component) -> DataFrame:
        df = maintenance.read_in_file_order(tables[component])
        return df.select("position", KEY, md5(component.column).alias("payload_hash"))

    return union_components(read_row_positions)


def _read_stored_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, CORE.table, DERIVED.table)
