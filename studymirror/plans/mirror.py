"""Manage the tables and metadata stored in a registry mirror's directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from studymirror.errors import CommitConflictError
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.keys import find_discarded_rows
from studymirror.operators.merge import union_components
from studymirror.operators.skew import with_shuffle_hint
from studymirror.runtime import run_concurrently
from studymirror.schema import COMPONENTS, CORE, DERIVED, ENVELOPE, KEY, PAYLOAD, STAMP
from studymirror.sources.catalog import MERGE_ON_READ, CatalogTable
from studymirror.sources.change_sets import ChangeSet
from studymirror.sources.scratch import temporary_table
from studymirror.sources.stored import StoredTable
from studymirror.sources.tables import fingerprint_agg
from studymirror.sources.versioned import VersionedFolder

PROVENANCE = (STAMP, ENVELOPE, "tables_updated")
QUARANTINE_SCHEMA = (
    f"source string, {KEY} string, {PAYLOAD} string, reason string, copies bigint"
)


class Mirror:
    """A mirror's stored tables and the supporting datasets that its jobs maintain.

    Attributes:
        tables: The stored table for each component.
        snapshots: Snapshots loaded from downloads.
        change_sets: The output of each diff.
        quarantine: Rows rejected because of a null or duplicate key.
        undo: Inverse change sets used for rollback.
        downloads: One commit per fully processed download in a backlog.
        backlogs: Staged backlogs, which may not be committed yet.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: DocumentLayout = STUDY_LAYOUT
    ) -> None:
        self.spark = spark
        self.path = path
        self.layout = layout
        self.tables = {
            part: CatalogTable.if_attached(
                StoredTable(spark, f"{path}/{part.table}", part)
            )
            for part in COMPONENTS
        }
        self.snapshots = VersionedFolder(spark, f"{path}/snapshots")
        self.change_sets = VersionedFolder(spark, f"{path}/change_sets")
        self.quarantine = VersionedFolder(spark, f"{path}/quarantine")
        self.undo = VersionedFolder(spark, f"{path}/undo")
        self.downloads = VersionedFolder(spark, f"{path}/downloads")
        self.backlogs = VersionedFolder(spark, f"{path}/backlogs")

    def adopt(self, core_path: str, derived_path: str) -> Mirror:
        """Initialize a new mirror from two existing Parquet tables, which are never modified."""
        self.tables[CORE].versions.adopt(core_path)
        self.tables[DERIVED].versions.adopt(derived_path)
        return self

    def attach(
        self,
        core_name: str,
        derived_name: str,
        provider: str = "iceberg",
        properties: Mapping[str, str] = MERGE_ON_READ,
    ) -> Mirror:
        """Initialize a new mirror with two named catalog tables as its merge targets.

        Missing tables are created with ``provider`` and ``properties``.
        """
        for part, name in zip(COMPONENTS, (core_name, derived_name)):
            self.tables[part] = CatalogTable.attach(
                self.tables[part], name, provider, properties
            )
        return self

    def register(self, core_name: str, derived_name: str) -> Mirror:
        """Register both stored tables in the catalog under the given new names."""
        self.create_tables()
        self.set_aside({})
        entries = zip(self.tables.values(), (core_name, derived_name))
        run_concurrently(
            self.spark, *(partial(table.register, name) for table, name in entries)
        )
        return self

    def create_tables(self) -> None:
        """Create any missing stored tables, so that the initial sync is insert-only.

        Also refresh catalog entries that an interrupted job left at the previous version.
        """
        run_concurrently(self.spark, *(table.create for table in self.tables.values()))
        for table in self.tables.values():
            table.refresh_catalog()

    def rows(self) -> tuple[DataFrame, DataFrame]:
        """Return the current core and derived rows, deduplicated by key."""
        return self.tables[CORE].rows(), self.tables[DERIVED].rows()

    def studies(self) -> DataFrame:
        """Inner join both tables by key, with each payload and the version that last wrote it."""
        core_df, derived_df = (
            table.rows().withColumnRenamed(STAMP, part.version)
            for part, table in self.tables.items()
        )
        return core_df.join(with_shuffle_hint(derived_df), KEY)

    def last_change_sets(self) -> dict[str, str | None]:
        """Map each component to the change set that produced its table's current contents."""
        return {
            part.name: table.last_change_set() for part, table in self.tables.items()
        }

    def latest_diff_is_stale(self) -> bool:
        """Return whether other changes were applied after the latest change set was computed."""
        commit = self.change_sets.latest()
        diff_id = commit.folders.get("upserts")
        base_ids = commit.properties.get("computed_after", {})
        current_ids = self.last_change_sets()
        return any(
            current_ids[name] not in (diff_id, base_ids.get(name))
            for name in current_ids
        )

    def latest_diff(self) -> ChangeSet:
        """Return the latest change set, or raise ``CommitConflictError`` if it is stale."""
        changes = ChangeSet.of_commit(self.spark, self.change_sets.latest())
        if self.latest_diff_is_stale():
            raise CommitConflictError(
                "The tables have changed since the latest diff; diff again"
            )
        return changes

    def rows_to_quarantine(self, inputs: Mapping[str, DataFrame]) -> DataFrame:
        """Return null-key rows and discarded duplicates from job inputs and adopted tables.

        ``inputs`` maps source names to DataFrames with a key and a payload column. An input that
        spans several downloads has their date as a third column, which is appended to the name.
        """
        sources = dict(inputs)
        for part, table in self.tables.items():
            if not table.is_settled():
                sources[part.table] = table.raw_rows().select(KEY, part.column)
        labelled_dfs = (
            df.select(concat_ws(" ", lit(name), *df.columns[2:]), *df.columns[:2])
            for name, df in sources.items()
        )
        combined_df = reduce(DataFrame.union, labelled_dfs).toDF("source", KEY, PAYLOAD)
        return find_discarded_rows(combined_df, PAYLOAD, by=["source"])

    def set_aside(
        self, inputs: Mapping[str, DataFrame], stamp: str | None = None
    ) -> None:
        """Idempotently append the result of ``rows_to_quarantine`` to the quarantine.

        Each commit records the version ``stamp`` and a fingerprint of each source's rejected rows.
        A source is skipped if its fingerprint has already been recorded.
        """
        if not inputs and all(table.is_settled() for table in self.tables.values()):
            return
        history = (
            commit.properties.get("sources", {}) for commit in self.quarantine.history()
        )
        seen_fingerprints = {entry for sources in history for entry in sources.items()}
        with temporary_table(self.rows_to_quarantine(inputs)) as rejected_df:
            fingerprints = (
                rejected_df.groupBy("source")
                .agg(fingerprint_agg(*rejected_df.columns))
                .collect()
            )
            if new_sources := dict(set(map(tuple, fingerprints)) - seen_fingerprints):
                df = rejected_df.filter(col("source").isin(*new_sources))
                self.quarantine.publish(
                    df, append=True, version_holder=stamp, sources=new_sources
                )

    def provenance(self) -> DataFrame:
        """Return one row per change set committed to each table, with its source version."""
        schema = ", ".join(f"{name} string" for name in PROVENANCE)
        commits_df = union_components(
            lambda part: self.tables[part].versions.history_table(schema)
        )
        return commits_df.filter(col("tables_updated").isNotNull())

    def quarantined(self) -> DataFrame:
        """Return all quarantined rows."""
        return self.quarantine.read(QUARANTINE_SCHEMA)
