"""Catalog-backed stored tables that support ``MERGE INTO``, such as Iceberg or Delta.

These tables accept row-level changes, whereas a Parquet table is fully rewritten on every commit.
Spark has no built-in provider with row-level writes, so the tests do not execute the merge.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from studymirror.errors import MirrorError
from studymirror.operators.merge import deduplicate_feed
from studymirror.schema import KEY, PAYLOAD, STAMP
from studymirror.sources.stored import SORT_ORDER_KEY, PendingCommit, StoredTable
from studymirror.sources.versioned import NO_COMMIT, Commit

# Iceberg properties that let a merge avoid rewriting existing data files.
MERGE_ON_READ = {
    "write.delete.mode": "merge-on-read",
    "write.merge.mode": "merge-on-read",
    "write.update.mode": "merge-on-read",
}


class CatalogTable(StoredTable):
    """A catalog table of ids and payloads. Its folder in the mirror holds only the commit log."""

    @staticmethod
    def attach(
        table: StoredTable, name: str, provider: str, properties: Mapping[str, str]
    ) -> StoredTable:
        """Attach a new stored table to a catalog table, creating one sorted by id if absent."""
        if not table.spark.catalog.tableExists(name):
            writer = table.raw_rows(NO_COMMIT).drop(STAMP).writeTo(name).using(provider)
            # Iceberg reserves the sort order property, so its order is set with ALTER TABLE.
            sort_properties = {} if provider == "iceberg" else {SORT_ORDER_KEY: KEY}
            for key, value in {**properties, **sort_properties}.items():
                writer = writer.tableProperty(key, value)
            writer.create()
            if not sort_properties:
                table.spark.sql(f"ALTER TABLE {name} WRITE ORDERED BY {KEY}")
        table.versions.commit({}, after=NO_COMMIT, catalog_table=name)
        return CatalogTable.if_attached(table)

    @staticmethod
    def if_attached(table: StoredTable) -> StoredTable:
        """Return the attached catalog table, or ``table`` itself if there is none."""
        versions = table.versions
        if (
            versions.latest() is NO_COMMIT
            or "catalog_table" not in versions.get(1).properties
        ):
            return table
        return CatalogTable(table.spark, versions.path, table.component)

    @property
    def name(self) -> str:
        return self.versions.get(1).properties["catalog_table"]

    def raw_rows(self, commit: Commit | None = None) -> DataFrame:
        """Read the current table, ignoring ``commit``. The per-row version stamp is always null."""
        df = self.spark.table(self.name).select(KEY, self.component.column)
        return df.withColumn(STAMP, lit(None).cast("string"))

    def new_folder(self) -> str:
        raise MirrorError(f"Only the catalog can write the files of {self.name}")

    def stage_merge(self, feed: DataFrame) -> PendingCommit:
        """Stage an idempotent merge, safe to retry if interrupted before its commit is recorded."""
        requested_id = col("requested_id")
        is_delete = col("deletes")
        assignments = {self.component.column: col(PAYLOAD)}
        merge_writer = (
            deduplicate_feed(feed)
            .withColumnRenamed(KEY, "requested_id")
            .mergeInto(self.name, col(KEY) == requested_id)
            .whenMatched(is_delete)
            .delete()
            .whenMatched()
            .update(assignments)
            .whenNotMatched(~is_delete)
            .insert({KEY: requested_id, **assignments})
        )

        def commit(**properties: Any) -> Commit:
            merge_writer.merge()
            return self.versions.commit({}, **properties)

        return commit
