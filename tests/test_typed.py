"""Tests that all documents are parsed with a single inferred schema without data loss."""

import json

import pytest

from studymirror.operators.typed import infer_schema, parse_typed_documents
from studymirror.queries.documents import typed_nested_table
from studymirror.sources.scratch import materialize
from tests.brute_force import basics as b
from tests.support.inputs import make_snapshot
from tests.support.tables import assert_same_rows


def normalize_for_parquet(value):
    """Drop null fields and replace empty objects with the string "{}".

    Typed columns cannot distinguish null from missing fields, and objects that are
    always empty are stored as JSON strings.
    """
    if isinstance(value, dict):
        return {
            name: normalize_for_parquet(v) for name, v in value.items() if v is not None
        } or "{}"
    return (
        [normalize_for_parquet(item) for item in value]
        if isinstance(value, list)
        else value
    )


def test_preserves_all_rows(spark, data):
    expected_ids = [(row["nct_id"],) for row in data.tables["study_snapshot"]]
    assert_same_rows(
        typed_nested_table(spark, data.path).select("nct_id"), expected_ids
    )


def test_typed_rows_match_source_documents_excluding_derived_section(
    spark, data_folder
):
    def normalize_record(nct_id, json_text):
        return nct_id, b.canonical(
            normalize_for_parquet(b.without(b.parse(json_text), "derivedSection"))
        )

    data = data_folder("sf0.01")
    rows = typed_nested_table(spark, data.path).toArrow().to_pylist()
    assert sum(row["misfit_record"] is not None for row in rows) < len(rows) / 10
    assert_same_rows(
        [
            normalize_record(r.pop("nct_id"), r.pop("misfit_record") or json.dumps(r))
            for r in rows
        ],
        [normalize_record(*row.values()) for row in data.tables["study_snapshot"]],
    )


def test_infers_most_common_type_and_preserves_raw_json_on_mismatch(spark):
    mismatched_doc = '{"n":"3","list":"none","rate":1}'
    conforming_docs = ['{"n":1,"list":[{"x":true}]}', '{"n":2,"list":[],"rate":0.5}']
    snapshot = make_snapshot(spark, *conforming_docs, mismatched_doc)
    schema = infer_schema(snapshot)

    assert (
        schema.simpleString()
        == "struct<list:array<struct<x:boolean>>,n:bigint,rate:double>"
    )
    assert parse_typed_documents(snapshot, schema).drop("nct_id").orderBy(
        "n"
    ).collect() == [
        ([(True,)], 1, None, None),
        ([], 2, 0.5, None),
        (None, 3, 1.0, mismatched_doc),
    ]


def test_stores_empty_objects_as_json_strings(spark):
    snapshot = make_snapshot(spark, '{"empty":{},"nothing":null}')
    materialized_df = materialize(
        parse_typed_documents(snapshot, infer_schema(snapshot))
    )
    assert materialized_df.collect() == [(None, "{}", None, None)]


def test_outlier_documents_do_not_fail_job_or_change_schema(spark):
    conforming_docs = ['{"hasResults":true,"sites":[{"city":"a"}],"size":1.5}'] * 3
    outlier_docs = [
        '{"HasResults":true}',
        '{"sites":[{"city":"b"},{"City":"c"}]}',
        '{"size":1.%s}' % ("1" * 50),
        json.dumps({f"site{number}": 1 for number in range(20_001)}),
    ]
    snapshot = make_snapshot(spark, *conforming_docs, *outlier_docs)
    materialized_df = materialize(
        parse_typed_documents(snapshot, infer_schema(snapshot))
    )

    assert materialized_df.dtypes[1:-1] == [
        ("hasResults", "boolean"),
        ("sites", "array<struct<city:string>>"),
        ("size", "double"),
    ]
    assert_same_rows(
        materialized_df.select("misfit_record"),
        [(doc,) for doc in [None] * 3 + outlier_docs],
    )


@pytest.mark.parametrize("bound", [{"max_paths": 2}, {"max_members": 10}])
def test_stores_object_with_dynamic_keys_as_json_string(spark, bound):
    sites = {f"site{number}": 1 for number in range(10, 30)}
    snapshot = make_snapshot(spark, *[json.dumps({"n": 1, "sites": sites})] * 2)
    rows = parse_typed_documents(snapshot, infer_schema(snapshot, **bound)).collect()
    assert rows == [(None, 1, b.canonical(sites), None)] * 2
