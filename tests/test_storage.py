"""Tests for versioned datasets and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from studymirror.errors import CommitConflictError, MissingInputError
from studymirror.sources.scratch import materialize, scratch_folder, temporary_table
from studymirror.sources.versioned import NO_COMMIT, VersionedFolder


def ids(dataset):
    return sorted(row["id"] for row in dataset.read("id long").collect())


def test_only_committed_rows_are_visible(spark, tmp_path):
    dataset = VersionedFolder(spark, f"{tmp_path}/a folder")
    assert dataset.latest() is NO_COMMIT and ids(dataset) == []

    dataset.publish(spark.range(2))
    dataset.stage({"rows": spark.range(50, 60)})
    assert ids(dataset) == [0, 1]


def test_commit_overwrites_or_appends(spark, tmp_path):
    dataset = VersionedFolder(spark, tmp_path)
    dataset.publish(spark.range(1), append=True)
    dataset.publish(spark.range(1, 2), append=True)
    assert ids(dataset) == [0, 1]

    dataset.publish(spark.range(5, 6))
    dataset.publish(spark.range(6, 7), append=True)
    assert ids(VersionedFolder(spark, tmp_path)) == [5, 6]


def test_superseded_folders_exclude_current_and_adopted_files(spark, tmp_path):
    dataset = VersionedFolder(spark, tmp_path / "table")
    dataset.adopt(f"{tmp_path}/elsewhere")
    superseded_commit = dataset.publish(spark.range(1))
    dataset.publish(spark.range(2))
    dataset.publish(spark.range(3), append=True)
    assert dataset.superseded_folders() == [superseded_commit.folders["rows"]]


def test_new_reader_sees_latest_commit_and_all_properties(spark, tmp_path):
    writer = VersionedFolder(spark, tmp_path)
    for number in range(1, 14):
        writer.commit({}, note=f"é{number}")
        assert VersionedFolder(spark, tmp_path).latest().properties == {
            "note": f"é{number}"
        }
    assert sorted(writer.history_table("note string").collect())[-1] == (13, "é13")


def test_commit_from_stale_version_raises_conflict(spark, tmp_path):
    stale_writer = VersionedFolder(spark, tmp_path)
    other_writer = VersionedFolder(spark, tmp_path)
    base_commit = stale_writer.publish(spark.range(1))
    other_writer.publish(spark.range(7, 8))

    with pytest.raises(CommitConflictError):
        stale_writer.publish(spark.range(3), after=base_commit)
    assert ids(stale_writer) == [7]


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_local_session_sets_default_checkpoint_dir_once(spark):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    first, second = (scratch_folder(session, "step") for _ in range(2))

    assert (
        first != second
        and [str(Path(first).parent), str(Path(second).parent)] == checkpoint_dirs * 2
    )
    assert materialize(spark.range(3), first).count() == 3


def test_temporary_table_is_deleted_on_exit(spark):
    with temporary_table(spark.range(3)) as df:
        folder = Path(urlsplit(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert folder.parent.exists() and not folder.exists()


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
