"""Check quality metrics against a pure-Python reference, and filtering on synthetic junk text."""

import math
from collections import Counter

import numpy as np
import pytest

from studymirror.llm import queries
from studymirror.llm.quality import (
    fit_language_profiles,
    jensen_shannon_distance,
    evaluate_quality,
)
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_rows,
    read_sample_table,
    unordered,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = list(zip(*(words[n:] for n in range(5))))
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_chars, n_symbols = len("".join(words)), sum(c in "#*$%&|<>" for c in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        doc_id,
        len(words),
        n_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


@pytest.fixture(scope="module")
def corpus():
    generator = TextGenerator(1)
    return [
        (generator.text(200, lang or "ee"), lang) for lang in ["aa", "bb", None] * 30
    ]


@pytest.fixture(scope="module")
def references(spark, corpus):
    failing_rows = [("spam " * 9000, "aa"), (None, "zz")]
    return fit_language_profiles(
        spark.createDataFrame(corpus + failing_rows, "text string, lang string")
    )


def test_language_profiles_count_all_valid_texts(corpus, references):
    assert [profile.lang for profile in references] == ["aa", "bb", "und"]
    counts = Counter(
        word for text, lang in corpus if lang == "aa" for word in text.split()
    )
    common_words = sorted(counts, key=lambda word: (-counts[word], word))[:20]
    assert references[0].common_words == common_words
    assert references[0].word_counts[:-1].tolist() == [
        counts[word] for word in common_words
    ]
    assert references[0].word_counts.sum() == counts.total()


def test_jensen_shannon_distance_matches_known_values():
    histograms = np.array([[2, 2, 0], [0, 0, 5], [1, 0, 0], [0, 0, 0]])
    actual = jensen_shannon_distance(histograms, np.array([1, 1, 0]))
    half_overlap_distance = math.sqrt(
        (math.log2(4 / 3) + (math.log2(2 / 3) + 1) / 2) / 2
    )
    assert actual == pytest.approx([0, 1, half_overlap_distance, 1])


def test_rejects_junk_but_keeps_short_and_mislabelled_prose(spark, references):
    generator = TextGenerator(2)
    prose = [
        generator.text(n, lang)
        for lang in ("aa", "bb", "ee")
        for n in (10, 25, 40, 90, 3000)
    ]
    text = generator.text(200)
    rare_words = sorted(set(generator.words(3000)), key=len)[-200:]
    junk = [text.upper(), text.replace(" ", " ### "), " ".join(rare_words)]
    junk += [" ".join(map(str, range(200))), generator.text(200, "gg")]
    rows = sorted(
        evaluate_quality(
            documents(spark, prose + junk, lang="bb"), references
        ).collect()
    )
    assert not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * len(prose) + [False] * len(junk)
    assert [row.reference_lang for row in rows[4:15:5]] == ["aa", "bb", "und"]


def test_base_counts_match_reference_on_edge_case_rows(spark, references):
    generator = TextGenerator(3)
    rows = make_edge_case_rows() + [
        (-n, "".join(generator.choices("ab \n", k=n))) for n in range(1, 300, 7)
    ]
    rows += [(-1000 - n, " ".join(generator.choices("ab", k=n))) for n in range(40)]
    for profiles in (references, []):
        result = evaluate_quality(
            documents(spark, rows, kept="old", n_words=0), profiles
        )
        assert unordered(result.select(BASE_COLUMNS).collect()) == unordered(
            compute_base_counts(*r) for r in rows
        )
        assert result.filter("kept IS NULL OR base_failed AND kept").isEmpty()


def test_handles_empty_table(spark):
    docs = documents(spark, [], lang="aa")
    assert evaluate_quality(docs, fit_language_profiles(docs)).collect() == []


def test_query_keeps_high_quality_and_drops_most_low_quality_documents(spark):
    rows = (
        queries.quality_verdicts(spark, get_sample_dir())
        .select(*BASE_COLUMNS, "kept")
        .collect()
    )
    assert unordered(r[:-1] for r in rows) == unordered(
        compute_base_counts(*r) for r in read_sample_rows()
    )
    labels = {row["doc_id"]: row["quality"] for row in read_sample_table("labels")}
    assert (
        np.mean([r.kept for r in rows if labels.get(r.doc_id) and not r.base_failed])
        > 0.98
    )
    assert np.mean([r.kept for r in rows if labels.get(r.doc_id) == 0]) < 0.15
