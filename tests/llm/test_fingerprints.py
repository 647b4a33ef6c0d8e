"""Test that MinHash fingerprints give unbiased estimates of Jaccard similarity."""

import numpy as np
import pytest

from studymirror.llm.fingerprints import MinHash, to_hex
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_rows,
    make_shingles,
)


@pytest.mark.parametrize(
    "minhash", [MinHash(), MinHash(512, bits=1), MinHash(128, bits=16)]
)
@pytest.mark.parametrize("length", [15, 1500], ids=["mostly empty bins", "full bins"])
def test_estimates_are_accurate_and_unbiased(spark, minhash, length):
    generator = TextGenerator(length)
    texts = [generator.text(length) for _ in range(200)]
    pairs = [
        (text, generator.edited(text, n * length // 500))
        for n, text in enumerate(texts)
    ]
    df = minhash.fingerprint(
        spark.createDataFrame(pairs, ["a", "b"]), {"a": "x", "b": "y"}
    )

    errors = []
    for left, right, estimate in df.select(
        "a", "b", minhash.similarity("x", "y")
    ).collect():
        left_shingles = make_shingles(left, 5)
        right_shingles = make_shingles(right, 5)
        errors.append(
            estimate
            - len(left_shingles & right_shingles) / len(left_shingles | right_shingles)
        )
        assert 0 <= estimate <= 1 and (left != right or estimate == 1)
    # Bin sampling variance, plus the variance from chance collisions among the distinct minima.
    variance = 0.25 / minhash.bins + 1 / (
        min(minhash.bins, 2 * length) * (2**minhash.bits - 1)
    )
    assert abs(np.mean(errors)) < 0.015 and np.var(errors) < 1.2 * variance


def test_fingerprint_depends_only_on_document_words(spark):
    def collect_fingerprints(docs):
        return (
            MinHash().fingerprint(docs).select("text", to_hex("fingerprint")).collect()
        )

    rows = [*make_edge_case_rows(), (7, " ONE\ttwo\n")]
    single_partition_rows = collect_fingerprints(
        documents(spark, rows, fingerprint="old").coalesce(1)
    )
    assert len(single_partition_rows) == len(rows)
    assert set(single_partition_rows) == set(
        collect_fingerprints(documents(spark, rows[::-1]))
    )
    by_text = dict(single_partition_rows)
    assert (
        by_text[None]
        == by_text[""]
        == "0" * 256
        != by_text["one two"]
        == by_text[" ONE\ttwo\n"]
        != by_text["x"]
    )
    assert collect_fingerprints(documents(spark, [])) == []


def test_rejects_bin_count_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHash(bins=10)
