"""Tests that a pre-split snapshot produces the same diffs as a raw one without reparsing."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException

from studymirror.errors import MissingInputError, VersionError
from studymirror.operators import components
from studymirror.operators.diff import detect_upserts
from studymirror.plans.mirror import Mirror
from studymirror.plans.recovery import simulate_interrupted_sync
from studymirror.plans.sync import diff_snapshot, split_snapshot
from studymirror.plans.trial import create_mirror_copy
from studymirror.schema import SNAPSHOT_SCHEMA
from studymirror.sources.change_sets import ChangeSet
from studymirror.sources.splits import ValidatedSnapshot
from studymirror.sources.tables import read_table
from tests.brute_force import basics as b
from tests.brute_force import steps, sync
from tests.support.inputs import make_snapshot
from tests.support.registry import make_study_json
from tests.support.tables import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_interrupted_sync_parses_once_and_matches_normal_sync_on_edge_cases(
    spark, data_folder
):
    data = data_folder("odd")
    mirror = create_mirror_copy(spark, data.path)
    with patch.object(
        components, "with_parsed", wraps=components.with_parsed
    ) as parse_spy:
        result_df = simulate_interrupted_sync(
            mirror, read_table(spark, data.path, "study_snapshot")
        )

    assert parse_spy.call_count == 1
    assert not any("/change_sets/" in file for file in result_df.inputFiles())
    assert_same_rows(result_df, sync.resume_sync_after_stop(data.tables))
    assert_same_rows(mirror.quarantined(), steps.quarantined_rows(data.tables))
    first, *rest = (ChangeSet.of_commit(spark, c) for c in mirror.change_sets.history())
    assert len({changes.identity for changes in (first, *rest)}) == 3
    upserts_df = first.upserts.select(
        "nct_id", "core_study_record", "derived_section_norm_json"
    )
    expected = (row for row in sync.diff_snapshot(data.tables) if row[1] != "DELETE")
    assert_same_rows(upserts_df, [(row[0], row[3], row[4]) for row in expected])
    envelopes = {
        (b.build_envelope(row["study_record"]),)
        for row in data.tables["study_snapshot"]
    }
    assert_same_rows(first.versions, envelopes)


def test_split_snapshot_diff_avoids_parse_and_shuffle(spark, tmp_path, capsys):
    mirror = Mirror(spark, f"{tmp_path}/mirror")
    path = f"{tmp_path}/it's split"
    mirror.register("split_core", "split_derived")
    # The truncated JSON is synthetic test data.
    snapshot_df = spark.createDataFrame(
        [("A", make_study_json("A")), ("B", '{"a":')], SNAPSHOT_SCHEMA
    )
    split_snapshot(mirror, snapshot_df, path)
    validated_snapshot = ValidatedSnapshot.read(spark, path)

    detect_upserts(validated_snapshot.rows, *mirror.rows(), is_split=True).explain()
    plan = capsys.readouterr().out
    assert (
        plan.count("Bucketed: true") == 3
        and "Exchange" not in plan
        and "parseJson" not in plan
    )
    with pytest.raises(PySparkException, match="The record of B"):
        diff_snapshot(mirror, validated_snapshot)


@pytest.mark.parametrize(
    "studies", [[], [make_study_json("A", "v1"), make_study_json(None, "v2")]]
)
def test_split_writes_nothing_without_exactly_one_version_stamp(
    spark, tmp_path, studies
):
    mirror = Mirror(spark, f"{tmp_path}/mirror")
    path = f"{tmp_path}/split"
    with pytest.raises(VersionError):
        split_snapshot(mirror, make_snapshot(spark, *studies), path)
    assert not Path(mirror.path).exists()
    with pytest.raises(MissingInputError):
        ValidatedSnapshot.read(spark, path)
