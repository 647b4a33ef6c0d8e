"""Tests that compare each exact query with its brute-force reference and SQL definition."""

from importlib import import_module

import pytest

from studymirror.errors import VersionError
from studymirror.queries import catalog, sql_definitions
from tests.support.inputs import read_ids_by_file
from tests.support.registry import CORE, DERIVED
from tests.support.tables import assert_same_rows, run_sql, write_folder

# The estimate, model and typing tests check these against error bounds or expected behavior.
APPROXIMATE_QUERIES = {
    "approx_changed_studies",
    "approx_component_sizes",
    "approx_path_cardinality",
    "estimate_change_shares",
    "cluster_studies_by_terms",
    "predict_core_change",
    "suggest_condition_branch",
    "typed_nested_table",
}
VERSION_GATED_QUERIES = {
    "diff_snapshot",
    "sync_snapshot",
    "resume_sync_after_stop",
    "state_bootstrap",
}


@pytest.mark.parametrize("name", sorted(catalog().keys() - APPROXIMATE_QUERIES))
def test_query_matches_brute_force_and_sql(spark, data, name):
    query = catalog()[name]
    module_name = query.__module__.rpartition(".")[2]
    brute_force = getattr(import_module(f"tests.brute_force.{module_name}"), name)
    if name in VERSION_GATED_QUERIES and not data.tables["study_snapshot"]:
        with pytest.raises(VersionError):
            query(spark, data.path)
        return

    result_df = query(spark, data.path)
    rows = result_df.collect()

    assert_same_rows(rows, brute_force(data.tables))
    if sql := sql_definitions().get(name):
        sql_columns, sql_rows = run_sql(data.path, sql)
        assert result_df.columns == sql_columns
        assert_same_rows(rows, sql_rows)


def test_every_sql_definition_has_an_exact_query():
    assert sql_definitions().keys() <= catalog().keys() - APPROXIMATE_QUERIES


def test_change_pattern_percentages_round_half_up_and_ties_share_rank(spark, tmp_path):
    column_lists = [[CORE], [DERIVED]] + [[CORE, DERIVED]] * 30
    upserts = [{"columns_to_update": columns} for columns in column_lists]
    folder = write_folder(tmp_path, {"pending_upserts": upserts})
    assert catalog()["change_patterns"](spark, folder).collect() == [
        ("BOTH", 30, 93.75, 1),
        ("CORE_ONLY", 1, 3.13, 2),
        ("DERIVED_ONLY", 1, 3.13, 2),
    ]


def test_custom_diff_rules_support_arbitrary_keyed_documents(spark, tmp_path):
    json_by_sku = {
        1: ('{"tags":[1,2],"seen":1}', '{"seen":2,"tags":[2,1]}'),
        2: ('{"tags":[1,2]}', '{"tags":[1,2,2]}'),
    }
    rows = [
        (week, sku, pair[week]) for sku, pair in json_by_sku.items() for week in (0, 1)
    ]
    products_df = spark.createDataFrame([*rows, (1, 3, "{}")], ["week", "sku", "body"])
    products_df.write.parquet(f"{tmp_path}/products.parquet")

    query = catalog()["diff_downloads_custom_rules"]
    result_df = query(
        spark, str(tmp_path), ["seen"], ["tags"], "products", "sku", "body", "week"
    )
    assert_same_rows(result_df, [(2, "UPDATE"), (3, "INSERT")])


def test_published_table_is_written_to_output_path_sorted_by_id(
    spark, data_folder, tmp_path, as_if_large
):
    catalog()["study_summary_table"](
        spark, data_folder("odd").path, output=f"{tmp_path}/summary"
    )
    ids_by_file = read_ids_by_file(tmp_path / "summary")
    assert len(ids_by_file) > 1 and sum(ids_by_file, []) == sorted(sum(ids_by_file, []))
