"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import lit

from studymirror.operators.diff import detect_deletions, detect_upserts
from studymirror.operators.merge import build_component_feed, merge_feed
from studymirror.plans.sync import apply_change_set
from studymirror.plans.trial import create_mirror_copy, load_pending_change_set
from studymirror.queries import catalog
from studymirror.schema import CORE
from studymirror.sources.tables import read_table, read_tables

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def folder(data_folder):
    return data_folder("odd").path


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    ["split_components", "browse_arrays_wide", "extract_json_paths", "patch_documents"],
)
def test_document_transforms_scan_and_parse_once(spark, folder, plan_of, name):
    plan = plan_of(catalog()[name](spark, folder))
    assert plan.count("FileScan") == plan.count("parseJson") == 1
    assert not re.search("Exchange|Python|Arrow", plan)


@pytest.mark.parametrize(
    "name",
    [
        "change_counts",
        "change_patterns",
        "apply_summary",
        "table_stats",
        "change_trend",
    ],
)
def test_reports_prune_json_columns(spark, folder, plan_of, name):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plan_of(catalog()[name](spark, folder))
    )
    assert scans and not re.search("record|json", "".join(scans))


def test_deletion_detection_reads_only_key_columns(spark, folder, plan_of):
    tables = read_tables(
        spark, folder, "study_snapshot", "studies_core", "studies_derived"
    )
    plan = plan_of(detect_deletions(*tables))
    assert (
        plan.count("ReadSchema: struct<nct_id:string>") == plan.count("FileScan") == 3
    )


def test_top_n_limit_is_applied_before_shuffle(spark, folder, plan_of):
    plan = plan_of(catalog()["most_changed_studies"](spark, folder))
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_bucketed_tables_are_not_reshuffled(spark, folder, plan_of):
    mirror = create_mirror_copy(spark, folder)
    changes = load_pending_change_set(spark, folder)
    apply_change_set(mirror, changes)
    core_df, derived_df = mirror.rows()

    diff_plan = plan_of(
        detect_upserts(read_table(spark, folder, "study_snapshot"), core_df, derived_df)
    )
    assert diff_plan.count("Exchange") == 1 and diff_plan.count("Bucketed: true") == 2

    feed_df = build_component_feed(changes.upserts, changes.deletions, CORE)
    merge_plan = plan_of(
        merge_feed(core_df, feed_df.withColumn("version_holder", lit("v")), CORE)
    )
    assert merge_plan.count("Exchange") == 1 and merge_plan.count("Bucketed: true") == 1
    assert "Exchange" not in plan_of(mirror.studies())


@pytest.mark.parametrize("name", ["browse_terms", "bucket_fingerprints"])
def test_deduplication_scans_json_columns_once(spark, folder, plan_of, name):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", plan_of(catalog()[name](spark, folder))
    )
    assert sum(bool(re.search("record|json", columns)) for columns in scans) == 1


def test_changed_records_are_prefiltered_before_single_join(spark, folder, plan_of):
    plan = plan_of(catalog()["changed_field_ranking"](spark, folder))
    assert (
        plan.count("SortMergeJoin")
        == len(re.findall("FileScan.*core_study_record", plan))
        == 1
    )
    pre_shuffle_plan = plan.rpartition("Exchange hashpartitioning(change_id")[2]
    assert re.search(
        "(?s)Filter [^\n]*filter_bits.*FileScan[^\n]*core_study_record",
        pre_shuffle_plan,
    )
