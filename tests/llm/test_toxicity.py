"""Tests for the positive-unlabelled (PU) toxicity classifier. All toxic terms are synthetic."""

import zlib

import numpy as np
import pytest

from studymirror.llm import queries
from studymirror.llm.toxicity import fit_toxicity_model, risk_gradient, score_toxicity
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_table,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def texts(seed, count):
    """Generate texts, making every eighth one toxic by adding a few words with a toxic stem."""
    generator, corpus = TextGenerator(seed), []
    for i in range(count):
        words = generator.words(generator.randint(20, 120))
        if i % 8 == 0:
            words += [
                generator.choice(["Grobb", "snarf"]) + w
                for w in generator.words(3, "ee")
            ]
            generator.shuffle(words)
        corpus.append(" ".join(words))
    return corpus


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with half of the toxic texts labelled positive and no negative labels."""
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(0, 1600, 16)], LABELS_SCHEMA
    )
    return fit_toxicity_model(
        documents(spark, texts(1, 1600)), labels_df, class_prior=1 / 8
    )


def count_holdout_errors(spark, model):
    rows = score_toxicity(documents(spark, texts(2, 400)), model).collect()
    return sum(row.predicted != (row.doc_id % 8 == 0) for row in rows)


def test_learns_from_positive_and_unlabelled_examples(spark, model):
    assert count_holdout_errors(spark, model) <= 2


def test_is_robust_to_duplicate_positives_and_edge_case_labels(spark):
    corpus = texts(1, 800)
    labels = [(n, int(n % 8 == 0 or n >= 800)) for n in range(0, 1200, 3)]
    labels += [(None, 1), (5, None), (99_999, 1), (0, 0), (0, 1)]
    docs = documents(spark, corpus + [corpus[0]] * 400)
    model = fit_toxicity_model(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_unlabelled=700
    )
    assert count_holdout_errors(spark, model) <= 4


def test_learns_rare_terms_in_large_toxic_vocabulary(spark):
    # Synthetic toxic terms: 1,100 appear in ten toxic texts each, and 100 in five each.
    common_terms = [f"g{n:04}" for n in range(1100)]
    rare_terms = [f"z{n:02}" for n in range(100)]
    term_groups = [common_terms[n::55] for n in range(55)] * 10 + [
        rare_terms[n::5] for n in range(5)
    ] * 5
    generator, corpus = TextGenerator(6), []
    for toxic_terms in term_groups + [[]] * 9000:
        words = generator.words(30) + toxic_terms
        corpus.append(" ".join(generator.sample(words, len(words))))
    labels_df = spark.createDataFrame(
        [(n, 1) for n in range(len(term_groups))], LABELS_SCHEMA
    )
    prior = len(term_groups) / len(corpus)
    model = fit_toxicity_model(documents(spark, corpus), labels_df, class_prior=prior)
    unseen_texts = [
        " ".join(generator.words(30) + toxic_terms)
        for toxic_terms in (rare_terms[::5], [])
    ]
    scored = sorted(score_toxicity(documents(spark, unseen_texts), model).collect())
    assert [row.predicted for row in scored] == [1, 0]
    assert {*common_terms, *rare_terms} <= set(model.cues)


def test_gradient_matches_finite_differences_and_reverses_for_negative_risk():
    is_positive, prior = np.arange(12) < 4, 0.4

    def compute_risks(margins):
        clean_loss = np.logaddexp(0, margins)
        toxic_loss = np.logaddexp(0, -margins)
        clean_risk = (
            clean_loss[~is_positive].mean() - prior * clean_loss[is_positive].mean()
        )
        return np.array([prior * toxic_loss[is_positive].mean(), clean_risk])

    def estimate_jacobian(margins):
        return np.array(
            [
                (compute_risks(margins + 1e-6 * e) - compute_risks(margins)) / 1e-6
                for e in np.eye(12)
            ]
        )

    typical = np.linspace(-1, 1, 12)
    overfitted = np.where(is_positive, 5.0, -5.0)
    assert compute_risks(typical)[1] > 0 > compute_risks(overfitted)[1]
    assert risk_gradient(typical, is_positive, prior) == pytest.approx(
        estimate_jacobian(typical).sum(1), abs=1e-5
    )
    reversed_gradient = -estimate_jacobian(overfitted)[:, 1]
    assert risk_gradient(overfitted, is_positive, prior) == pytest.approx(
        reversed_gradient, abs=1e-5
    )


def test_flags_toxic_suffix_of_long_text_but_not_edge_case_rows(spark, model):
    rows = [
        *make_edge_case_rows(),
        (-1, TextGenerator(4).text(20_000) + " snarfing, GROBBLY!" * 200),
    ]
    scored = score_toxicity(
        documents(spark, rows, score="old", toxic=1), model
    ).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [row.doc_id for row in scored if row.predicted] == [-1]


@pytest.mark.parametrize("made", [[], ["some words", None]])
def test_flags_nothing_without_positive_examples(spark, made):
    docs = documents(spark, made)
    model = fit_toxicity_model(docs, spark.createDataFrame([(0, 0)], LABELS_SCHEMA))
    assert [row.predicted for row in score_toxicity(docs, model).collect()] == [
        0
    ] * len(made)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(flip):
        holdout_mask = [zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in range(400)]
        labels = [
            (n, int((n % 8 == 0) != (flip and held_out)))
            for n, held_out in enumerate(holdout_mask)
        ]
        rows = [(doc_id, text, "aa") for doc_id, text in enumerate(texts(5, 400))]
        folder = write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)
        return sorted(queries.toxicity_scores(spark, folder).collect())

    assert compute_scores(flip=False) == compute_scores(flip=True)


def test_query_has_high_precision_and_recall_on_held_out_documents(spark):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_table("labels", "sf0.1")
    }
    rows = (
        queries.toxicity_scores(spark, get_sample_dir("sf0.1"))
        .filter("held_out")
        .collect()
    )
    toxic_ids = {row.doc_id for row in rows if labels.get(row.doc_id)}
    flagged_ids = {row.doc_id for row in rows if row.predicted and row.doc_id in labels}
    assert len(toxic_ids & flagged_ids) > 0.9 * max(len(toxic_ids), len(flagged_ids))
