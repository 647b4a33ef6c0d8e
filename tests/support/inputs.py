"""Helpers to build small job inputs and inject a failure at a given commit."""

import zipfile
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from studymirror.schema import SNAPSHOT_SCHEMA
from studymirror.sources.versioned import VersionedFolder
from tests.brute_force import basics as b


class SimulatedCrash(Exception):
    """Raised to simulate a node failure."""


def make_snapshot(spark, *records):
    rows = [(b.get_text(b.parse(record), b.KEY_PATH), record) for record in records]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def write_zip(path, members, compression=zipfile.ZIP_DEFLATED):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return str(Path(path).parent)


def write_files(folder, files):
    for name, content in files.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(folder)


def read_ids_by_file(folder):
    """Return the NCT IDs in each non-empty Parquet file in a folder, ordered by file name."""
    files = sorted(Path(str(folder).removeprefix("file:")).glob("*.parquet"))
    return [
        ids
        for file in files
        if (ids := pq.ParquetFile(file).read()["nct_id"].to_pylist())
    ]


@contextmanager
def crash_at_commit(folder_name, skipped=0):
    """Inject a crash just before a commit to ``folder_name`` and assert that the job fails.

    The first ``skipped`` commits to that folder proceed normally.
    """
    original_commit = VersionedFolder.commit
    attempts = []

    def commit_or_crash(self, *args, **kwargs):
        if self.path.endswith(f"/{folder_name}"):
            attempts.append(self.path)
            if len(attempts) > skipped:
                raise SimulatedCrash("made-up crash")
        return original_commit(self, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(VersionedFolder, "commit", commit_or_crash)
        yield
