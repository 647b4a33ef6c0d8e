"""Tests for diff, apply and the staged daily run: writes, no-ops, auditing and recovery."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from studymirror.errors import (
    CommitConflictError,
    MirrorError,
    MissingInputError,
    VersionError,
)
from studymirror.layout import DocumentLayout
from studymirror.plans import recovery
from studymirror.plans.daily import run_with_audit
from studymirror.plans.maintenance import compact
from studymirror.plans.mirror import Mirror
from studymirror.plans.stages import run_stages
from studymirror.plans.sync import apply_change_set, diff_snapshot, sync_snapshot
from studymirror.plans.trial import create_mirror_copy, load_pending_change_set
from studymirror.queries.change_sets import pending_table_writes
from studymirror.schema import CORE, DERIVED, SNAPSHOT_SCHEMA
from studymirror.sources.change_sets import PART_SCHEMAS, ChangeSet
from studymirror.sources.stored import get_catalog_sort_column
from studymirror.sources.tables import read_table
from tests.brute_force import basics as b
from tests.brute_force import change_sets, steps
from tests.support.inputs import (
    crash_at_commit,
    read_ids_by_file,
    make_snapshot,
    write_zip,
)
from tests.support.registry import make_study_json
from tests.support.tables import assert_same_rows, write_folder


@pytest.fixture
def mirror(spark, tmp_path):
    return Mirror(spark, f"{tmp_path}/mirror")


def get_latest_commit_numbers(mirror):
    return [table.versions.latest().number for table in mirror.tables.values()]


def versions(mirror):
    return mirror.studies().select("nct_id", "core_version", "derived_version")


def test_each_table_applies_only_its_own_changes_and_records_their_version(
    spark, mirror
):
    sync_snapshot(
        mirror,
        make_snapshot(
            spark,
            make_study_json("A", "v1"),
            make_study_json("B", None),
            make_study_json("C", "v1"),
        ),
    )
    amended = make_study_json("A", "v2", status="COMPLETED")
    sync_snapshot(
        mirror,
        make_snapshot(
            spark, amended, make_study_json("B", "v2"), make_study_json("C", "v2")
        ),
    )
    reindexed = make_study_json("B", "v3", conditions=["D2"])
    sync_snapshot(mirror, make_snapshot(spark, amended.replace("v2", "v3"), reindexed))

    assert_same_rows(versions(mirror), [("A", "v2", "v1"), ("B", "v1", "v3")])
    expected = [("core", 2, "v1"), ("core", 3, "v2"), ("core", 4, "v3")]
    expected += [("derived", 2, "v1"), ("derived", 3, "v3")]
    assert_same_rows(
        mirror.provenance(),
        [
            (n, commit, v, b.build_envelope(make_study_json("", v)), f'["studies_{n}"]')
            for n, commit, v in expected
        ],
    )


def test_version_stamp_formatting_and_term_order_changes_commit_nothing(spark, mirror):
    sync_snapshot(
        mirror,
        make_snapshot(spark, make_study_json("A", "v1", conditions=["D1", "D2"])),
    )
    commits_before = get_latest_commit_numbers(mirror)
    equivalent_json = b.canonical(
        b.parse(make_study_json("A", "v2", conditions=["D2", "D1"]))
    )
    changes = sync_snapshot(mirror, make_snapshot(spark, equivalent_json))

    assert get_latest_commit_numbers(mirror) == commits_before
    assert [
        spark.read.parquet(changes.folders[part]).count() for part in PART_SCHEMAS
    ] == [0, 0, 1]
    assert mirror.change_sets.latest().properties["change_patterns"] == []


@pytest.mark.parametrize("stamps", [[], [None], ["v1", "V1"], ["v1", "v1 "]])
def test_sync_writes_nothing_without_exactly_one_version_stamp(spark, mirror, stamps):
    with pytest.raises(VersionError):
        sync_snapshot(
            mirror,
            make_snapshot(spark, *(make_study_json("A", stamp) for stamp in stamps)),
        )
    assert not Path(mirror.path).exists()


def test_diff_fails_on_malformed_json(spark, mirror):
    # The truncated JSON is synthetic test data.
    snapshot_df = spark.createDataFrame(
        [("A", make_study_json("A")), ("B", '{"a":')], SNAPSHOT_SCHEMA
    )
    with pytest.raises(PySparkException, match="The record of B"):
        diff_snapshot(mirror, snapshot_df)
    with pytest.raises(MissingInputError):
        ChangeSet.of_commit(spark, mirror.change_sets.latest())


def test_diff_quarantines_invalid_rows_without_modifying_tables(spark, data_folder):
    data = data_folder("odd")
    mirror = create_mirror_copy(spark, data.path)
    changes = diff_snapshot(mirror, read_table(spark, data.path, "study_snapshot"))

    assert get_latest_commit_numbers(mirror) == [1, 1]
    assert_same_rows(mirror.quarantined(), steps.quarantined_rows(data.tables))
    envelopes = {
        (b.build_envelope(row["study_record"]),)
        for row in data.tables["study_snapshot"]
    }
    assert_same_rows(changes.versions, envelopes)


@pytest.mark.parametrize("missing", PART_SCHEMAS)
def test_change_set_requires_all_three_tables(spark, data_folder, missing):
    folders = load_pending_change_set(spark, data_folder("odd").path).folders
    with pytest.raises(MissingInputError, match=missing):
        ChangeSet(spark, {**folders, missing: folders[missing] + ".absent"})


def test_apply_resumes_after_crash_between_commits(spark, data_folder, as_if_large):
    data = data_folder("odd")
    mirror = create_mirror_copy(spark, data.path)
    with crash_at_commit(DERIVED.table):
        apply_change_set(mirror, load_pending_change_set(spark, data.path))
    assert get_latest_commit_numbers(mirror) == [2, 1]
    quarantined_count = mirror.quarantined().count()

    restarted = Mirror(spark, mirror.path)
    assert apply_change_set(restarted, load_pending_change_set(spark, data.path)) == [
        DERIVED
    ]
    assert apply_change_set(restarted, load_pending_change_set(spark, data.path)) == []
    assert restarted.quarantined().count() == quarantined_count > 0
    for component, table in restarted.tables.items():
        expected = change_sets.applied(data.tables, component.name)
        assert_same_rows(table.raw_rows().drop("version_holder"), expected.items())
        assert all(
            ids == sorted(ids)
            for ids in read_ids_by_file(*table.versions.current_folders())
        )


def test_rollback_does_not_revert_later_commits(spark, mirror):
    sync_snapshot(mirror, make_snapshot(spark, make_study_json("A", "v1")))
    recovery.apply_reversibly(
        mirror, diff_snapshot(mirror, make_snapshot(spark, make_study_json("B", "v2")))
    )
    assert recovery.roll_back(mirror) == [CORE, DERIVED]
    assert recovery.roll_back(mirror) == []
    assert_same_rows(versions(mirror), [("A", "v1", "v1")])

    recovery.apply_reversibly(
        mirror, diff_snapshot(mirror, make_snapshot(spark, make_study_json("B", "v3")))
    )
    sync_snapshot(
        mirror, make_snapshot(spark, make_study_json("B", "v4", status="COMPLETED"))
    )
    with pytest.raises(CommitConflictError):
        recovery.roll_back(mirror)
    assert_same_rows(versions(mirror), [("B", "v4", "v3")])


def test_catalog_table_sync_requires_provider_with_merge_support(spark, mirror):
    core_df = spark.createDataFrame([("B", "{}")], ["nct_id", CORE.column])
    core_df.write.saveAsTable("plain_core", format="parquet")
    mirror.attach("plain_core", "plain_derived", provider="parquet")

    reopened = Mirror(spark, mirror.path)
    changes = diff_snapshot(reopened, make_snapshot(spark, make_study_json("A")))
    assert spark.table("plain_derived").columns == ["nct_id", DERIVED.column]
    assert get_catalog_sort_column(spark, "plain_derived") == "nct_id"
    assert_same_rows(changes.deletions, [("B", "DELETE", [CORE.column])])
    with pytest.raises(PySparkException, match="does not support MERGE INTO"):
        apply_change_set(reopened, changes)
    assert reopened.provenance().isEmpty()
    with pytest.raises(MirrorError, match="Only the catalog"):
        compact(reopened.tables[CORE])


def test_audit_table_omits_skipped_tables(spark, tmp_path):
    tables = {
        "pending_upserts": [{"nct_id": "A", "columns_to_update": [CORE.column]}],
        "pending_versions": [
            {"version_holder_json": b.build_envelope(make_study_json("A", "v1"))}
        ],
    }
    folder = write_folder(tmp_path / "data", tables)
    audit_path = f"{tmp_path}/audit"
    for _ in range(2):
        pending_table_writes(spark, folder, audit_path)
    audit_df = spark.read.parquet(audit_path).select("table_name", "version_holder")
    assert_same_rows(audit_df, [("studies_core", "v1")] * 2)


def test_daily_run_resumes_from_last_completed_stage(mirror, tmp_path):
    day_one = write_zip(
        tmp_path / "1/a.zip", {"s/NCT0001.json": make_study_json("A", "v1")}
    )
    with pytest.raises(MissingInputError):
        run_stages(mirror, day_one, ["apply"])
    with crash_at_commit("change_sets"):
        run_stages(mirror, day_one)

    assert run_stages(mirror, day_one) == ["diff", "apply"]
    assert run_stages(mirror, day_one) == []
    assert_same_rows(versions(mirror), [("A", "v1", "v1")])

    day_two = write_zip(
        tmp_path / "2/a.zip", {"s/NCT0002.json": make_study_json("B", "v2")}
    )
    assert run_stages(mirror, day_two, ["build"]) == ["build"]
    assert run_stages(mirror, day_two) == ["diff", "apply"]
    assert_same_rows(versions(mirror), [("B", "v2", "v2")])


def test_diff_stays_applied_after_compaction_but_is_stale_after_other_changes(
    spark, mirror, tmp_path, data_folder
):
    archives = write_zip(
        tmp_path / "in/a.zip", {"s/NCT0001.json": make_study_json("A", "v1")}
    )
    run_stages(mirror, archives)
    compact(mirror.tables[CORE])
    assert run_stages(mirror, archives) == []

    apply_change_set(mirror, load_pending_change_set(spark, data_folder("odd").path))
    with pytest.raises(CommitConflictError):
        run_stages(mirror, archives, ["apply"])
    assert run_stages(mirror, archives) == ["diff", "apply"]
    assert_same_rows(versions(mirror), [("A", "v1", "v1")])


def test_mirror_supports_custom_document_layout(spark, tmp_path):
    layout = DocumentLayout("sku", "computed", "batch", {"tags": "name"})
    mirror = Mirror(spark, f"{tmp_path}/it's a mirror", layout)

    def sync(batch, price, tags):
        computed = {"batch": batch, "tags": [{"name": tag} for tag in tags]}
        text = json.dumps({"sku": "x", "price": price, "computed": computed})
        changes = sync_snapshot(
            mirror, spark.createDataFrame([("x", text)], SNAPSHOT_SCHEMA)
        )
        return [row["columns_to_update"] for row in changes.upserts.collect()]

    assert sync(1, 5, "ba") == [[CORE.column, DERIVED.column]]
    assert sync(2, 6, "ab") == [[CORE.column]]
    derived_json = '{"computed":{"tags":[{"name":"a"},{"name":"b"}]}}'
    assert_same_rows(
        mirror.studies(), [("x", '{"price":6,"sku":"x"}', "2", derived_json, "1")]
    )


def test_change_in_fortieth_digit_is_detected_as_update(spark, mirror):
    sync_snapshot(mirror, make_snapshot(spark, make_study_json("A", count=10**39)))
    changes = sync_snapshot(
        mirror, make_snapshot(spark, make_study_json("A", count=10**39 + 1))
    )
    assert_same_rows(
        changes.upserts.select("operation_type", "core_changed"), [("UPDATE", True)]
    )


def test_repeated_syncs_do_not_duplicate_quarantined_rows(spark, data_folder):
    data = data_folder("odd")
    mirror = create_mirror_copy(spark, data.path)
    for _ in range(3):
        sync_snapshot(mirror, read_table(spark, data.path, "study_snapshot"))
    assert_same_rows(mirror.quarantined(), steps.quarantined_rows(data.tables))


def test_bucket_count_scales_with_table_size_and_is_persisted(
    spark, mirror, monkeypatch
):
    def sync(status):
        studies = (
            make_study_json(f"S{number}", status=status) for number in range(300)
        )
        sync_snapshot(mirror, make_snapshot(spark, *studies))
        commit = mirror.tables[CORE].versions.latest()
        assert (
            len(read_ids_by_file(commit.folders["rows"]))
            == commit.properties["buckets"]
        )
        return commit.properties["buckets"]

    with monkeypatch.context() as patch:
        patch.setattr("studymirror.sources.stored.MAX_BUCKET_BYTES", 1000)
        num_buckets = sync("RECRUITING")
    assert (
        sync("COMPLETED")
        == num_buckets
        > int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def test_registered_tables_track_commits_and_ignore_failed_runs(spark, tmp_path):
    mirror = Mirror(spark, f"{tmp_path}/a mirror").register(
        "named_core", "named_derived"
    )
    run_stages(
        mirror,
        write_zip(tmp_path / "1/a.zip", {"s/NCT0001.json": make_study_json("A")}),
    )
    compact(Mirror(spark, mirror.path).tables[CORE])
    commits_before = get_latest_commit_numbers(mirror), mirror.change_sets.latest()

    mixed_versions = {
        "s/NCT0001.json": make_study_json("B", "v1"),
        "s/NCT0002.json": make_study_json("C", "v2"),
    }
    for outcome, members in {
        "malformed": {"s/NCT0001.json": "{"},
        "bad_stamps": mixed_versions,
    }.items():
        audit_df = run_with_audit(
            mirror, write_zip(tmp_path / outcome / "a.zip", members)
        )
        assert_same_rows(
            audit_df.drop("component"), [(outcome, 0, 0, 0, 1, "nct_id")] * 2
        )
    assert (
        get_latest_commit_numbers(mirror),
        mirror.change_sets.latest(),
    ) == commits_before
    assert_same_rows(spark.table("named_core"), mirror.tables[CORE].rows())
    with pytest.raises(MirrorError, match="is taken"):
        Mirror(spark, f"{tmp_path}/another").register("named_core", "named_derived")


def test_audit_prunes_json_columns_of_unchanged_tables(spark, tmp_path, capsys):
    core_rows = [("A", "{}"), ("A", None), ("B", None), (None, "{}")]
    tables = {
        CORE.table: [{"nct_id": key, CORE.column: text} for key, text in core_rows]
    }
    mirror = create_mirror_copy(spark, write_folder(tmp_path / "data", tables))
    mirror.register("audited_core", "audited_derived")
    # The truncated JSON is synthetic test data.
    audit_df = run_with_audit(
        mirror, write_zip(tmp_path / "in/a.zip", {"s/NCT0001.json": "{"})
    )

    audit_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == plan.count("ReadSchema: struct<>") == 2
    totals = {"core": 2, "derived": 0}
    assert_same_rows(
        audit_df, [(n, "malformed", 0, 0, 0, c, "nct_id") for n, c in totals.items()]
    )
