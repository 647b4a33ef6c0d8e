"""Tests for model accuracy on held-out data, reproducibility and persistence."""

import json
from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, substring_index

from studymirror.models import amendments, branches
from studymirror.models.saved import load_or_train
from studymirror.queries.change_log import predict_core_change
from studymirror.queries.studies import (
    cluster_studies_by_terms,
    suggest_condition_branch,
)
from studymirror.sources.tables import read_table
from studymirror.sources.versioned import VersionedFolder
from tests.brute_force import basics as b
from tests.brute_force.change_log import CUTOFF, amended_after_cutoff
from tests.support.tables import assert_same_rows, write_folder


def area_under_curve(labels, scores):
    ranks = pd.Series(scores).rank()[labels]
    positives = sum(labels)
    return (
        (ranks.sum() - positives * (positives + 1) / 2)
        / positives
        / (len(scores) - positives)
    )


def loaded(spark, path):
    return load_or_train(
        spark, path, lambda: pytest.fail("The saved model was not used")
    )


def get_known_branches(tables):
    path = "conditionBrowseModule.browseBranches"
    return {
        key: b.codes(b.parse(text), path) - {"All"}
        for key, text in b.listed(tables).items()
    }


def test_every_live_study_gets_a_probability(spark, data):
    rows = predict_core_change(spark, data.path).collect()
    assert_same_rows(
        [row[:2] for row in rows], amended_after_cutoff(data.tables).items()
    )
    assert all(0 <= row["probability"] <= 1 for row in rows)


def test_amendment_model_meets_auc_threshold_without_data_leakage(
    spark, data_folder, tmp_path
):
    path = data_folder("sf0.01").path
    model_path = f"{tmp_path}/model"
    rows = predict_core_change(spark, path, model_path=model_path).collect()
    assert (
        area_under_curve([r["changed"] for r in rows], [r["probability"] for r in rows])
        >= 0.7
    )

    log_df = read_table(spark, path, "change_log")
    pre_cutoff_df = log_df.where(
        col("changed_at").cast("string") < str(CUTOFF)
    ).repartition(7)
    for model in (
        loaded(spark, model_path),
        amendments.train_amendment_model(pre_cutoff_df, CUTOFF),
    ):
        rescored_df = amendments.score_amendments(model, pre_cutoff_df, CUTOFF).drop(
            "changed"
        )
        assert dict(rescored_df.collect()) == {
            row["nct_id"]: row["probability"] for row in rows
        }


def test_amendment_scoring_works_after_session_uses_observation(spark, tmp_path):
    spark.range(1).observe(Observation(), count("*")).collect()
    timestamp = datetime(2025, 1, 1)
    common_fields = {
        "operation_type": "INSERT",
        "changed_at": timestamp,
        "received_at": timestamp,
    }
    log = [{"change_id": n, "nct_id": f"NCT{n}", **common_fields} for n in range(3)]
    rows = predict_core_change(
        spark, write_folder(tmp_path, {"change_log": log})
    ).collect()
    assert_same_rows([row[:2] for row in rows], [(f"NCT{n}", False) for n in range(3)])
    assert all(0 < row["probability"] < 0.5 for row in rows)


def test_held_out_and_unindexed_studies_get_a_branch_seen_in_training(spark, data):
    labels = get_known_branches(data.tables)
    train_ids = {
        key for key, codes in labels.items() if codes and not key.endswith(("0", "1"))
    }
    rows = suggest_condition_branch(spark, data.path).collect()

    assert_same_rows(
        [r[:2] for r in rows], [(k, bool(labels[k])) for k in labels.keys() - train_ids]
    )
    assert {row["suggested_branch"] for row in rows} <= {
        n for k in train_ids for n in labels[k]
    }


def test_branch_model_meets_accuracy_threshold_using_only_core(
    spark, data_folder, tmp_path
):
    data = data_folder("sf0.01")
    model_path = f"{tmp_path}/model"
    rows = suggest_condition_branch(spark, data.path, model_path).collect()
    labels = get_known_branches(data.tables)
    hits = [
        row["suggested_branch"] in labels[row["nct_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert sum(hits) >= 0.75 * len(hits)
    assert_same_rows(suggest_condition_branch(spark, data.path), rows)

    core_rows = [
        (key, b.component(text, "core")) for key, text in b.listed(data.tables).items()
    ]
    examples_df = branches.build_branch_examples(
        spark.createDataFrame(core_rows, ["nct_id", "study_record"])
    )
    model = branches.load_or_train(VersionedFolder(spark, model_path), examples_df)
    rescored_df = branches.suggest_branches(model, examples_df).drop("held_out")
    assert {(row["nct_id"], row["suggested_branch"]) for row in rows} <= set(
        rescored_df.collect()
    )


def test_branch_model_supports_high_cardinality_labels(spark, tmp_path):
    def make_snapshot_row(number, last_digit):
        condition = "".join("abcdefghij"[int(digit)] for digit in str(number))
        module = {"browseBranches": [{"abbrev": f"B{number}"}]}
        document = {
            "protocolSection": {"conditionsModule": {"conditions": [condition]}},
            "derivedSection": {"conditionBrowseModule": module},
        }
        return {
            "nct_id": f"B{number}:{last_digit}",
            "study_record": json.dumps(document),
        }

    held_out = range(0, 1500, 50)
    snapshot = [make_snapshot_row(number, 5) for number in range(1500)] + [
        make_snapshot_row(n, 0) for n in held_out
    ]
    result_df = suggest_condition_branch(
        spark, write_folder(tmp_path, {"study_snapshot": snapshot})
    )
    assert_same_rows(
        result_df, [(f"B{number}:0", True, f"B{number}") for number in held_out]
    )


def test_every_parseable_stored_document_gets_a_topic_row(spark, data):
    stored = b.stored(data.tables, "derived")
    parseable_ids = [
        (key,) for key, text in stored.items() if b.parse(text) is not None
    ]
    assert_same_rows(
        cluster_studies_by_terms(spark, data.path).select("nct_id"), parseable_ids
    )


def test_clustering_recovers_and_labels_synthetic_topics(spark, tmp_path):
    def make_derived_row(topic, number):
        codes = [topic, f"{topic}-wide", f"{topic}{number % 5}"] if topic else []
        module = {"meshes": [{"id": code, "term": code.upper()} for code in codes]}
        text = json.dumps({"derivedSection": {"conditionBrowseModule": module}})
        return {"nct_id": f"{topic}:{number}", "derived_section_norm_json": text}

    topics = ("heart", "lung", "skin", "")
    stored = [
        make_derived_row(topic, number) for topic in topics for number in range(40)
    ]
    result_df = cluster_studies_by_terms(
        spark, write_folder(tmp_path, {"studies_derived": stored}), 3
    )

    topic_col = substring_index("nct_id", ":", 1)
    labels = [
        (name, 40, f"{name}, {name}-wide, {name}0".upper()) for name in topics[:3]
    ]
    assert_same_rows(
        result_df.select(topic_col, "topic_size", "topic_label").distinct(),
        [*labels, ("", None, None)],
    )
