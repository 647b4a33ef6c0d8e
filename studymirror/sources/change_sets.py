"""Change sets: three Parquet tables describing one diff to apply to the stored tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from studymirror.errors import MissingInputError
from studymirror.schema import DELETIONS_SCHEMA, UPSERTS_SCHEMA, VERSIONS_SCHEMA
from studymirror.sources.filesystem import Location
from studymirror.sources.tables import fingerprint, read_parquet
from studymirror.sources.versioned import Commit

PART_SCHEMAS = {
    "upserts": UPSERTS_SCHEMA,
    "deletions": DELETIONS_SCHEMA,
    "versions": VERSIONS_SCHEMA,
}


@dataclass(frozen=True)
class ChangeSet:
    """Persisted upserts, deletions and version envelopes. All three tables must exist.

    Attributes:
        folders: The path of each of the three tables.
        settled: Whether this library's diff wrote it, which guarantees one row per non-null id.
    """

    spark: SparkSession
    folders: Mapping[str, str]
    settled: bool = False

    def __post_init__(self) -> None:
        missing = [
            part
            for part in PART_SCHEMAS
            if part not in self.folders
            or not Location(self.spark, self.folders[part]).exists()
        ]
        if missing:
            raise MissingInputError(
                f"The change set has no {', '.join(missing)}; run a diff first"
            )

    @classmethod
    def of_commit(cls, spark: SparkSession, commit: Commit) -> ChangeSet:
        """Load the change set published by a diff commit."""
        return cls(spark, commit.folders, settled=True)

    @cached_property
    def upserts(self) -> DataFrame:
        return self._read("upserts")

    @cached_property
    def deletions(self) -> DataFrame:
        return self._read("deletions")

    @cached_property
    def versions(self) -> DataFrame:
        return self._read("versions")

    @cached_property
    def identity(self) -> str:
        """The idempotency key that commits record for this change set.

        This library's diff never reuses a folder, so its path is unique. External tools do reuse
        folders, so their change sets are identified by a content fingerprint.
        """
        if self.settled:
            return self.folders["upserts"]
        parts = (self.upserts, self.deletions, self.versions)
        hashes = [df.select(xxhash64(*df.columns)) for df in parts]
        return fingerprint(hashes[0].union(hashes[1]).union(hashes[2]).toDF("row"))

    def _read(self, part: str) -> DataFrame:
        return read_parquet(self.spark, PART_SCHEMAS[part], self.folders[part])
