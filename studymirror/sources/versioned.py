"""Publish Parquet folders atomically through an append-only commit log.

A job writes to new folders under ``data/`` and then adds a numbered commit file under
``commits/`` that references them. Readers follow the commit log, so they never see partial output
from a failed job, and a rerun replaces a result instead of duplicating it. Earlier versions stay
readable until removed manually; the library never overwrites or deletes them.
"""

import json
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from studymirror.errors import CommitConflictError
from studymirror.runtime import run_concurrently
from studymirror.sources.filesystem import Location
from studymirror.sources.tables import read_parquet

ROWS_PART = "rows"


@dataclass(frozen=True)
class Commit:
    """Metadata for a published version.

    Attributes:
        number: The commit number, starting at 1 with no gaps.
        base: The first commit included in this version; equal to ``number`` unless it appends.
        folders: The output path of each part added by this commit, keyed by part name.
        properties: Metadata recorded by the job.
        committed_at: The commit timestamp in ISO 8601 format.
    """

    number: int
    base: int
    folders: Mapping[str, str]
    properties: Mapping[str, Any]
    committed_at: str | None = None


NO_COMMIT = Commit(number=0, base=1, folders={}, properties={})


class VersionedFolder:
    """A single-writer dataset of one or more named parts, with replace and append commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(Location(spark, path))
        self._known = {0: NO_COMMIT}

    def latest(self) -> Commit:
        """Find the latest commit by exponential search. Return ``NO_COMMIT`` if there is none."""
        number, stride = max(self._known), 1
        while stride:
            if self._record(number + stride).exists():
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return self.get(number)

    def get(self, number: int) -> Commit:
        """Return the commit with the given number."""
        if number not in self._known:
            self._known[number] = Commit(**json.loads(self._record(number).read_text()))
        return self._known[number]

    def history(self, first: int = 1) -> list[Commit]:
        """Return the commits from number ``first`` onward, oldest first."""
        return [self.get(number) for number in range(first, self.latest().number + 1)]

    def history_table(self, properties_schema: str) -> DataFrame:
        """Return one row per commit, with its number and the fields in ``properties_schema``."""
        paths = [f"{self.path}/commits"] if self.latest().number else []
        reader = self.spark.read.schema(
            f"number bigint, properties struct<{properties_schema}>"
        )
        return reader.json(paths).selectExpr("number AS commit_number", "properties.*")

    def current_folders(self, part: str = ROWS_PART) -> list[str]:
        """Return the folders that make up one part of the latest version, oldest first."""
        commits = self.history(self.latest().base)
        return [commit.folders[part] for commit in commits if part in commit.folders]

    def superseded_folders(self) -> list[str]:
        """Return folders under ``data/`` from earlier versions that the latest no longer uses."""
        superseded_commits = self.history()[: self.latest().base - 1]
        folders = (
            folder
            for commit in superseded_commits
            for folder in commit.folders.values()
        )
        return [folder for folder in folders if folder.startswith(f"{self.path}/data/")]

    def read(self, schema: str, part: str = ROWS_PART) -> DataFrame:
        """Read one part of the latest version. The result is empty before the first commit."""
        return read_parquet(self.spark, schema, *self.current_folders(part))

    def new_folders(self, *parts: str) -> dict[str, str]:
        """Return a unique output path for each part of a new version."""
        version = uuid.uuid4().hex
        return {part: f"{self.path}/data/{version}/{part}" for part in parts}

    def stage(self, parts: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write parts concurrently without committing them, and return their folders."""
        folders = self.new_folders(*parts)
        writes = (
            partial(rows.write.parquet, folders[part]) for part, rows in parts.items()
        )
        run_concurrently(self.spark, *writes)
        return folders

    def commit(
        self,
        folders: Mapping[str, str],
        *,
        after: Commit | None = None,
        append: bool = False,
        **properties: Any,
    ) -> Commit:
        """Commit staged folders as a new version.

        Args:
            folders: The folder of each part, keyed by part name.
            after: The version the data was computed from. The commit fails with a conflict if
                this is no longer the latest version.
            append: Append to the latest version instead of replacing it.
            properties: JSON values to record with the commit.
        """
        previous = after or self.latest()
        number = previous.number + 1
        now = datetime.now(timezone.utc).isoformat(timespec="seconds")
        commit = Commit(
            number, previous.base if append else number, dict(folders), properties, now
        )
        if not self._record(number).create_text(json.dumps(asdict(commit))):
            raise CommitConflictError(
                f"Another job has committed version {number} of {self.path}"
            )
        self._known[number] = commit
        return commit

    def publish(self, rows: DataFrame, **options: Any) -> Commit:
        """Write and commit a single-part version. ``options`` are passed to ``commit``."""
        return self.commit(self.stage({ROWS_PART: rows}), **options)

    def adopt(self, source: str) -> Commit:
        """Register existing Parquet files as the first version without copying or changing them."""
        return self.commit(
            {ROWS_PART: str(Location(self.spark, source))}, after=NO_COMMIT
        )

    def _record(self, number: int) -> Location:
        return Location(self.spark, f"{self.path}/commits/{number:010d}.json")
