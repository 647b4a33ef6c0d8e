"""Test language identification: accuracy on unseen text, bit error correction and ambiguity flags."""

import zlib
from dataclasses import replace

import numpy as np
import pytest

from studymirror.llm import queries
from studymirror.llm.language import codewords, fit_language_model, identify_language
from tests.llm.corpus import (
    SYLLABLES,
    TextGenerator,
    documents,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_table,
)


@pytest.fixture(scope="module")
def labelled(spark):
    generator = TextGenerator(1)
    rows = [
        (generator.text(generator.randint(3, 60), lang), lang)
        for lang in [*SYLLABLES, "aa"] * 40
    ]
    rows += [(None, "aa"), ("123", "only digits"), (generator.text(9), None)]
    return spark.createDataFrame(rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def predict_languages(spark, model, rows):
    docs = documents(spark, rows, SCORE="old", lang="ee")
    return sorted(
        identify_language(docs, model).collect(), key=lambda row: row.doc_id or 0
    )


@pytest.mark.parametrize("n_languages", [2, 3, 4, 5, 6, 9, 40])
def test_codewords_differ_in_at_least_half_of_their_bits(n_languages):
    codebook = codewords(n_languages)
    hamming_distances = (codebook[:, None] != codebook).sum(axis=2)[
        ~np.eye(n_languages, dtype=bool)
    ]
    assert 2 * hamming_distances.min() >= codebook.shape[1]
    assert (np.abs(codebook.sum(axis=0)) < n_languages).all()


def test_identifies_unseen_texts_even_with_one_inverted_classifier(spark, model):
    generator = TextGenerator(2)
    languages = [*SYLLABLES] * 20
    texts = [generator.text(25, lang) for lang in languages]
    assert model.languages == sorted(SYLLABLES)
    for signs in ([1] * 7, [1, 1, -1, 1, 1, 1, 1]):
        rows = predict_languages(
            spark, replace(model, weights=model.weights * np.float32(signs)), texts
        )
        assert [row.lang_pred for row in rows] == languages


def test_decoding_downweights_unreliable_bit(model):
    margins = model.codewords[:1] * [1, 1, 1, 1, 1, 1, -30]
    downweighted_model = replace(
        model, reliability=model.reliability * [1, 1, 1, 1, 1, 1, 0.01]
    )
    assert (
        model.decode(margins).argmax()
        != 0
        == downweighted_model.decode(margins).argmax()
    )


def test_unknown_script_is_ambiguous_and_long_text_is_not_truncated(spark, model):
    generator = TextGenerator(3)
    long_text = f"{generator.text(30_000, 'aa')} {generator.text(90_000, 'dd')}"
    unknown_row, mixed_row = predict_languages(
        spark, model, ["ᚠᚢᚦ ᚨᚱᚲ ᚷᚹᚺᚾ", long_text]
    )
    assert unknown_row.ambiguous and unknown_row.score < 0.5
    assert mixed_row.lang_pred == "dd" and not mixed_row.ambiguous


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = predict_languages(spark, model, make_edge_case_rows())
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert 0 <= row.score <= 1


def test_model_is_independent_of_partitioning(labelled, model):
    assert np.array_equal(
        fit_language_model(labelled.repartition(3)).weights, model.weights
    )


@pytest.mark.parametrize(
    ("condition", "expected"), [("false", "und"), ("lang = 'bb'", "bb")]
)
def test_handles_empty_or_single_language_training_data(
    spark, labelled, condition, expected
):
    model = fit_language_model(labelled.filter(condition))
    assert [
        row.lang_pred for row in predict_languages(spark, model, ["word", "7"])
    ] == [expected, "und"]
    assert predict_languages(spark, model, []) == []


def test_query_is_accurate_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_table()}
    rows = queries.document_languages(spark, get_sample_dir()).collect()
    held_out_by_id = {row.doc_id: row.held_out for row in rows}
    assert held_out_by_id == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
