"""Test that approximate queries stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from studymirror.analytics.activity import approx_changed_studies
from studymirror.operators.diff import estimate_change_shares
from studymirror.operators.profile import estimate_path_cardinality
from studymirror.queries import change_log as log_queries
from studymirror.queries import documents as document_queries
from studymirror.queries import sync as sync_queries
from tests.brute_force import basics as b
from tests.brute_force import change_log, documents, sync


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_change_shares_within_tolerance(spark, data):
    flags = sync.detect_component_changes(data.tables).values()
    exact_counts = Counter(
        b.classify_change_pattern(*changed, "UNCHANGED") for changed in flags
    )
    expected = {
        pattern: (
            len(flags),
            pytest.approx(exact_counts[pattern] / max(len(flags), 1), abs=0.02),
        )
        for pattern in ("BOTH", "CORE_ONLY", "DERIVED_ONLY", "UNCHANGED")
    }
    rows = sync_queries.estimate_change_shares(spark, data.path).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_sampled_change_shares_are_accurate_and_deterministic(spark):
    def make_df(column, text):
        return (
            spark.range(100_000)
            .select(col("id").cast("string"), text)
            .toDF("nct_id", column)
        )

    id_col = col("id")
    snapshot_df = make_df("study_record", lit("{}"))
    core_df = make_df("core_study_record", when(id_col >= 30_000, "{}"))
    derived_df = make_df(
        "derived_section_norm_json", when(id_col % 2 == 0, '{"derivedSection":null}')
    )
    rows = estimate_change_shares(snapshot_df, core_df, derived_df).collect()

    exact_shares = {
        "BOTH": 0.15,
        "CORE_ONLY": 0.15,
        "DERIVED_ONLY": 0.35,
        "UNCHANGED": 0.35,
    }
    shares = {row["change_pattern"]: row["share"] for row in rows}
    assert shares == pytest.approx(exact_shares, abs=0.02) and shares != exact_shares
    assert (
        estimate_change_shares(
            snapshot_df.repartition(3), core_df, derived_df
        ).collect()
        == rows
    )


def test_changed_study_counts_within_tolerance(spark, data):
    changes = [
        (row["changed_at"].date(), row["nct_id"])
        for row in change_log.changes(data.tables)
    ]
    expected = {}
    for day in {day for day, _ in changes}:
        window_ids = [
            nct_id
            for changed_on, nct_id in changes
            if day - timedelta(30) < changed_on <= day
        ]
        expected[day] = (len(window_ids), approx_count(len(set(window_ids))))
    rows = log_queries.approx_changed_studies(spark, data.path).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_path_cardinality_within_tolerance(spark, data):
    values_by_path = defaultdict(list)
    for _, document in documents.parse_snapshot_documents(data.tables):
        for path, json_type, value in b.iter_typed_values(document):
            if json_type in ("string", "number", "boolean"):
                values_by_path[path].append(b.canonical(value))
    expected = {
        path: (len(values), approx_count(len(set(values))))
        for path, values in values_by_path.items()
    }
    rows = document_queries.approx_path_cardinality(spark, data.path).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_high_cardinality_sketches_are_accurate_and_order_independent(spark):
    input_df = spark.range(90_000).selectExpr(
        "id AS change_id",
        "string(id) AS nct_id",
        "make_timestamp_ntz(2025, 1, int(1 + id % 2), 0, 0, 0) AS changed_at",
        "to_json(struct(id)) AS study_record",
    )

    def estimate_counts(df):
        rows = approx_changed_studies(df).orderBy("change_date").collect()
        return [row["studies"] for row in rows] + [
            estimate_path_cardinality(df).first()[-1]
        ]

    assert (
        estimate_counts(input_df)
        == estimate_counts(input_df.repartition(5))
        == approx_count([45_000, 90_000, 90_000])
    )


def test_component_size_quantiles_within_tolerance(spark, data):
    sizes_by_group = defaultdict(list)
    for row in change_log.deduplicate_changes(data.tables):
        for component, column in b.COMPONENT_COLUMNS.items():
            if (
                not change_log.deletes(row)
                and b.names(row, component)
                and row[column] is not None
            ):
                month = row["changed_at"].date().replace(day=1)
                sizes_by_group[month, component].append(len(row[column].encode()))

    rows = log_queries.approx_component_sizes(spark, data.path).collect()
    assert sorted(row[:2] for row in rows) == sorted(sizes_by_group)
    for row in rows:
        sizes = sorted(sizes_by_group[row[:2]])
        assert row[2:5] == (len(sizes), sum(sizes), sizes[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[5:], strict=True):
            min_rank = max(math.floor((quantile - 0.005) * len(sizes)), 1)
            assert (
                estimate
                in sizes[min_rank - 1 : math.ceil((quantile + 0.005) * len(sizes))]
            )
