"""Tests that skew-aware operators match standard ones and spread hot keys across partitions."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    md5,
    monotonically_increasing_id,
    spark_partition_id,
)

from studymirror.operators import keys
from studymirror.operators.sequences import Lag, slice_number, with_earlier
from studymirror.operators.skew import salted_full_join, with_group_aggregates
from tests.brute_force import basics as b
from tests.support.fixtures import settings
from tests.support.tables import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_rows(seed, size, hot_key_fraction=0.34):
    rng = random.Random(seed)
    other_keys = [None, *(f"k{number}" for number in range(size // 2))]
    ids = [
        "hot" if rng.random() < hot_key_fraction else rng.choice(other_keys)
        for _ in range(size)
    ]
    return [(key, rng.choice([None, "same", f"t{rng.randrange(999)}"])) for key in ids]


def max_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("filter_words", [keys.DEFAULT_BLOOM_FILTER_WORDS, 4, 1])
def test_deduplication_keeps_max_text_regardless_of_bloom_filter_size(
    spark, filter_words
):
    df = spark.createDataFrame(make_skewed_rows(1, 400), "nct_id string, text string")
    with settings(spark, {keys.BLOOM_FILTER_WORDS_SETTING: filter_words}):
        actual = keys.deduplicate_by_max_text(df, "text", hashed=md5("text")).collect()
    expected = b.max_text_by_id(df.collect(), "text")
    assert_same_rows(actual, [(key, b.md5(text)) for key, text in expected.items()])


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = {
        row["id"]
        for row in keys.bloom_prefilter(
            spark.range(20_000), spark.range(5_000)
        ).collect()
    }
    assert matched_ids >= set(range(5_000))
    assert len(matched_ids) < 5_050


def test_group_aggregates_match_window_without_partition_skew(spark):
    df = spark.createDataFrame(make_skewed_rows(2, 900), "id string, text string")
    df = df.withColumn("place", monotonically_increasing_id())
    result_df = with_group_aggregates(
        df, ["id"], "place", most=F.max("text"), size=count("*")
    )

    window = Window.partitionBy("id")
    assert_same_rows(
        result_df, df.select("*", F.max("text").over(window), count("*").over(window))
    )
    assert max_partition_fraction(result_df.filter("id = 'hot'")) < 0.5


@pytest.mark.parametrize(
    ("left_share", "right_share"), [(0.34, 0.34), (0.34, 0.01), (0, 0.34)]
)
@pytest.mark.parametrize("rows_per_lane", [1, 5])
def test_salted_full_join_matches_unsalted_join(
    spark, left_share, right_share, rows_per_lane
):
    left_df = spark.createDataFrame(
        make_skewed_rows(3, 300, left_share), "id string, a string"
    )
    right_df = spark.createDataFrame(
        make_skewed_rows(4, 300, right_share), "id string, b string"
    )
    joined_df = salted_full_join(left_df, right_df, "id", rows_per_lane)

    assert_same_rows(joined_df, left_df.join(right_df, "id", "full"))
    assert max_partition_fraction(joined_df.filter("id = 'hot'")) < 0.6


def make_change_log(spark, minutes):
    rng = random.Random(5)
    start = datetime(1969, 12, 31, 22, microsecond=7)
    rows = [
        (
            number - 450,
            key or "k",
            start + timedelta(minutes=rng.randrange(minutes)),
            text,
        )
        for number, (key, text) in enumerate(make_skewed_rows(6, 900))
    ]
    schema = "change_id long, nct_id string, changed_at timestamp_ntz, text string"
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize(("minutes", "bits"), [(300, 1), (300, 5), (300, 12), (1, 5)])
def test_lag_across_slices_matches_per_study_window(spark, minutes, bits):
    changes_df = make_change_log(spark, minutes)
    lag_specs = {
        "one": Lag("text"),
        "three": Lag("text", 3),
        "change": Lag("change_id"),
    }
    result_df = with_earlier(changes_df, slice_number(changes_df, bits), **lag_specs)

    window = Window.partitionBy("nct_id").orderBy("changed_at", "change_id")
    lags = ("text, 1", "text, 3", "change_id, 1")
    expected_df = changes_df.select(
        "*", *(expr(f"lag({lag}) IGNORE NULLS").over(window) for lag in lags)
    )
    assert_same_rows(result_df, expected_df)


@pytest.mark.parametrize("minutes", [1, 300])
def test_slices_preserve_change_order_and_split_identical_timestamps(spark, minutes):
    changes_df = make_change_log(spark, minutes)
    sliced_df = changes_df.withColumn("slice", slice_number(changes_df, bits=5))
    slice_ids = [
        row["slice"] for row in sliced_df.orderBy("changed_at", "change_id").collect()
    ]

    assert slice_ids == sorted(slice_ids)
    assert max(map(slice_ids.count, set(slice_ids))) < len(slice_ids) / 5
