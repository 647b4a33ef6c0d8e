"""Test that the CLI dispatches every job and returns the correct exit code."""

from datetime import date

import pytest

from studymirror import cli
from studymirror.plans.mirror import Mirror
from studymirror.queries import catalog
from studymirror.schema import CHANGE_LOG_SCHEMA, HISTORY_SCHEMA, SNAPSHOT_SCHEMA
from studymirror.streaming.downloads import notify_download_complete
from tests.brute_force import basics as b
from tests.support.inputs import write_files, write_zip
from tests.support.registry import make_study_json
from tests.support.tables import assert_same_rows, write_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return cli.main([str(arg) for arg in args])


def test_end_to_end_from_archive_to_export(spark, tmp_path, capsys, caplog):
    text = make_study_json("A", "v1")
    mirror_path = tmp_path / "mirror"
    assert (
        run(
            "run",
            mirror_path,
            write_zip(tmp_path / "in/a.zip", {"s/NCT0001.json": text}),
        )
        == 0
    )
    assert "type=TOTAL UPSERTS, count=1" in caplog.text
    assert "table_name=DERIVED TABLE, total_records=1" in caplog.text

    for command in ("compact", "renormalize", "superseded", "status"):
        assert run(command, mirror_path) == 0
    assert '["studies_core"]' in capsys.readouterr().out
    assert run("export", mirror_path, tmp_path / "out") == 0
    assert_same_rows(
        spark.read.text(f"{tmp_path}/out"), [(b.canonical(b.parse(text)),)]
    )

    caplog.clear()
    assert run("sync", mirror_path, tmp_path / "out", "--json-lines") == 0
    assert "type=TOTAL UPSERTS, count=0" in caplog.text


def test_gate_reports_validation_result_and_sets_exit_code(tmp_path, capsys):
    write_files(
        tmp_path,
        {"one": make_study_json("A", "v1"), "other": make_study_json("B", "v2")},
    )
    assert run("gate", tmp_path / "one", "--json-lines") == 0
    assert "Single versionHolder found: v1" in capsys.readouterr().out
    assert run("gate", tmp_path, "--json-lines") == 1
    assert (
        "Multiple versionHolders found (2 distinct values)" in capsys.readouterr().err
    )


@pytest.mark.parametrize("command", ["apply", "status", "compact", "rollback"])
def test_commands_fail_on_missing_input(tmp_path, command):
    assert run(command, tmp_path) == 1
    assert not any(tmp_path.iterdir())


def test_rejects_snapshot_without_id_column(tmp_path, capsys):
    no_id_path = write_rows(
        tmp_path / "a.parquet",
        "study_record string",
        [{"study_record": make_study_json("A")}],
    )
    assert (
        run("sync", tmp_path / "mirror", no_id_path)
        == run("gate", tmp_path / "nowhere")
        == 1
    )
    assert "has no column nct_id" in capsys.readouterr().err


def test_applies_and_rolls_back_change_set_on_adopted_tables(
    spark, data_folder, tmp_path
):
    data = data_folder("sf0.001")

    def get_table_paths(*names):
        return [f"{data.path}/{name}.parquet" for name in names]

    pending_paths = get_table_paths(
        "pending_upserts", "pending_deletions", "pending_versions"
    )
    assert (
        run("adopt", tmp_path, *get_table_paths("studies_core", "studies_derived")) == 0
    )
    assert run("apply", tmp_path, "--reversible", "--change-set", *pending_paths) == 0
    assert run("rollback", tmp_path) == 0
    core_df = Mirror(spark, str(tmp_path)).rows()[0].drop("version_holder")
    assert_same_rows(core_df, b.stored(data.tables, "core").items())

    assert (
        run("diff", tmp_path, *get_table_paths("study_snapshot"))
        == run("apply", tmp_path)
        == 0
    )
    assert run("backfill", tmp_path / "past", *get_table_paths("snapshot_history")) == 0
    assert (
        run(
            "expire-log", *get_table_paths("change_log"), tmp_path / "log", "2025-10-01"
        )
        == 0
    )


def test_file_and_stream_commands_write_output(spark, data_folder, tmp_path):
    tables = data_folder("sf0.001").tables
    day = date(2026, 1, 1)
    write_files(
        tmp_path,
        {
            "json/a.json": make_study_json("A"),
            "notices/1": "a.json",
            "csv/a.csv": "n\n1",
        },
    )
    write_rows(tmp_path / "log/0.parquet", CHANGE_LOG_SCHEMA, tables["change_log"])
    write_rows(
        tmp_path / "history/0.parquet", HISTORY_SCHEMA, tables["snapshot_history"]
    )
    download_path = tmp_path / f"inbox/documents/download_date={day}/0.parquet"
    write_rows(download_path, SNAPSHOT_SCHEMA, tables["study_snapshot"])
    notify_download_complete(
        spark, f"{tmp_path}/inbox", day, len(tables["study_snapshot"])
    )

    paths_by_command = {
        "load-files": ["json", "load-files"],
        "csv": ["csv", "out/csv"],
        "stream-files": ["json", "notices", "stream-files"],
        "stream-downloads": ["stream-downloads", "inbox"],
        "stream-replica": ["log", "stream-replica"],
        "stream-counts": ["log", "stream-counts"],
        "stream-detect": ["history", "stream-detect"],
        "stream-versions": ["history", "stream-versions"],
    }
    for command, paths in paths_by_command.items():
        assert run(command, *(tmp_path / path for path in paths)) == 0
        assert any(tmp_path.glob(f"**/{command}/**/*.parquet")), command


def test_query_accepts_arguments_and_writes_result(
    spark, data_folder, tmp_path, capsys
):
    options = ["--set", "per_month=1", "--output", tmp_path / "top"]
    assert run("query", "most_changed_studies", data_folder("odd").path, *options) == 0
    assert {
        row["position"] for row in spark.read.parquet(f"{tmp_path}/top").collect()
    } == {1}

    for invalid_arg in ("per_year=1", "per_month=ten"):
        assert run("query", "most_changed_studies", tmp_path, "--set", invalid_arg) == 1
    assert run("queries") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(catalog())
