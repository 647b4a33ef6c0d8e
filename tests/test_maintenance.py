"""Test that maintenance jobs make the expected changes and are idempotent."""

from datetime import datetime
from itertools import pairwise

import pytest

from studymirror.errors import VerificationError
from studymirror.operators.change_log import filter_unexpired_changes
from studymirror.operators.components import reassemble_documents, split_components
from studymirror.plans import maintenance
from studymirror.plans.trial import create_mirror_copy, load_pending_change_set
from studymirror.schema import CHANGE_LOG_SCHEMA, CORE, DERIVED
from studymirror.sources.stored import StoredTable
from studymirror.sources.tables import read_table, write_table
from studymirror.sources.versioned import VersionedFolder
from tests.brute_force import basics as b
from tests.brute_force import change_log, change_sets, steps
from tests.support.inputs import read_ids_by_file, make_snapshot
from tests.support.registry import make_study_json
from tests.support.tables import assert_same_rows, write_rows


def test_renormalize_rewrites_only_outdated_documents_and_is_idempotent(
    spark, data_folder
):
    data = data_folder("odd")
    mirror = create_mirror_copy(spark, data.path)
    assert not maintenance.renormalize(mirror).isEmpty()
    assert maintenance.renormalize(mirror).isEmpty()

    for component, table in mirror.tables.items():
        stored = b.stored(data.tables, component.name)
        expected = [
            (nct_id, b.component(text, component.name) or text)
            for nct_id, text in stored.items()
        ]
        assert_same_rows(table.rows().drop("version_holder"), expected)
        assert table.versions.latest().number == 2
    expected_quarantined = [
        row for row in steps.quarantined_rows(data.tables) if row[0] != "snapshot"
    ]
    assert_same_rows(mirror.quarantined(), expected_quarantined)


@pytest.fixture
def lopsided_table(spark, tmp_path):
    skewed_ids = [f"k{i % 200:03d}" for i in range(600)] + ["k100"] * 300
    table = StoredTable(spark, f"{tmp_path}/table", CORE)
    rows = ({"nct_id": nct_id, CORE.column: "{}"} for nct_id in skewed_ids)
    table.versions.adopt(write_rows(tmp_path / "rows.parquet", table.schema, rows))
    return table


def test_compaction_balances_files_and_splits_only_hot_key(lopsided_table):
    ids_by_file = read_ids_by_file(
        *maintenance.compact(lopsided_table).folders.values()
    )

    assert sum(ids_by_file, []) == sorted(sum(ids_by_file, []))
    assert len(ids_by_file) == 8 and max(map(len, ids_by_file)) < 1.3 * 900 / 8
    assert {
        ids[-1] for ids, next_ids in pairwise(ids_by_file) if ids[-1] == next_ids[0]
    } == {"k100"}


def test_compaction_does_not_commit_on_row_loss(lopsided_table, monkeypatch):
    monkeypatch.setattr(
        maintenance, "write_table", lambda df, path: write_table(df.limit(5), path)
    )
    with pytest.raises(VerificationError):
        maintenance.compact(lopsided_table)
    assert lopsided_table.raw_rows().count() == 900


def test_change_log_expiration_preserves_replayed_state(spark, data_folder, tmp_path):
    data = data_folder("odd")
    log = VersionedFolder(spark, tmp_path)
    full_log_df = read_table(spark, data.path, "change_log")
    for source_df in (full_log_df.filter("change_id < 99"), full_log_df, full_log_df):
        maintenance.expire_change_log(source_df, log, change_log.CUTOFF)
    assert log.latest().number == 2
    retained_df = log.read(CHANGE_LOG_SCHEMA)
    assert_same_rows(
        filter_unexpired_changes(retained_df, change_log.CUTOFF), retained_df
    )

    retained_tables = {"change_log": retained_df.toArrow().to_pylist()}
    assert len(retained_tables["change_log"]) < len(change_log.changes(data.tables))
    for as_of in (change_log.CUTOFF, datetime(2025, 11, 2, 1, 30), datetime.max):
        assert change_log.replay(retained_tables, as_of) == change_log.replay(
            data.tables, as_of
        )


def test_refresh_term_counts_is_idempotent(spark, data_folder, tmp_path):
    data = data_folder("odd")
    counts = VersionedFolder(spark, tmp_path)
    derived_df = read_table(spark, data.path, DERIVED.table)
    for _ in range(2):
        maintenance.refresh_term_counts(
            counts, derived_df, load_pending_change_set(spark, data.path)
        )
    actual_df = counts.read(maintenance.TERM_COUNTS_SCHEMA)
    assert_same_rows(actual_df, change_sets.refresh_term_counts(data.tables))


def test_components_round_trip_through_reassembly(spark):
    snapshot_df = make_snapshot(
        spark, make_study_json("A", "v7", conditions="ZYX"), make_study_json("B", "v7")
    )
    components_df = split_components(snapshot_df)
    assert_same_rows(
        split_components(reassemble_documents(components_df, components_df, "v7")),
        components_df,
    )
