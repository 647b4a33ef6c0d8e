"""Snapshots stored as components, so that multiple diffs can reuse them without reparsing."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from studymirror.errors import MissingInputError
from studymirror.schema import CORE, DERIVED, ENVELOPE, KEY
from studymirror.sources.stored import read_bucketed_by_id
from studymirror.sources.versioned import NO_COMMIT, ROWS_PART, VersionedFolder

SPLIT_COLUMNS = (KEY, CORE.column, DERIVED.column, ENVELOPE)


@dataclass(frozen=True)
class ValidatedSnapshot:
    """A snapshot that has passed the version check, with its invalid rows quarantined.

    Attributes:
        rows: The components and the envelope of each non-null id, bucketed by id.
        version: The version check result for the whole snapshot.
    """

    rows: DataFrame
    version: Mapping[str, Any]

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> ValidatedSnapshot:
        """Read the latest split snapshot published at ``path``."""
        commit = VersionedFolder(spark, path).latest()
        if commit is NO_COMMIT:
            raise MissingInputError(f"No snapshot has been split in {path}")
        schema = ", ".join(f"{name} string" for name in SPLIT_COLUMNS)
        df = read_bucketed_by_id(
            spark, schema, commit.folders[ROWS_PART], commit.properties["buckets"]
        )
        return cls(df, commit.properties["version"])
