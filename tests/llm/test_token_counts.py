"""Check prefix-table token counts against encoding each prefix from scratch."""

from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from studymirror.llm import queries, token_counts
from studymirror.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from studymirror.llm.tokenizer import WordTokenizer, pretokenize, resolve_tokenizer_path
from studymirror.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    documents,
    encode_with_library,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_rows,
    unordered,
)


def count(text):
    return len(encode_with_library(BYTE_TOKENIZER, text))


def count_byte_tokens(docs):
    return token_counts.count_tokens(docs, resolve_tokenizer_path(BYTE_TOKENIZER))


def test_prefix_counts_match_direct_encoding():
    counter = token_counts.PrefixCounter(
        WordTokenizer(resolve_tokenizer_path(BYTE_TOKENIZER))
    )

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=10
        ).map("".join)
    )
    def check_prefix_counts(text):
        words = pretokenize(pa.array([text]))
        deltas = words.expand(counter.steps(words.vocabulary))[0].as_py()
        assert list(accumulate(deltas)) == [
            count(text[: n + 1]) for n in range(len(text))
        ]

    check_prefix_counts()


def test_materialized_table_supports_prefix_counts_and_truncation(spark):
    text = "Notwithstanding  they're\n\ninternationally 日本 renowned<|endoftext|>!"
    counts = [count(text[:n]) for n in range(len(text) + 1)]
    assert counts != sorted(counts)
    limits = [None, *range(-1, len(text) + 2)]
    materialized_df = materialize(
        count_byte_tokens(documents(spark, [(n, text) for n in limits]))
    )

    prefix_counts_df = token_counts.count_prefix_tokens(materialized_df, col("doc_id"))
    for row in token_counts.truncate(prefix_counts_df, col("doc_id")).collect():
        limit = 999 if row.doc_id is None else max(row.doc_id, 0)
        max_length = max(n for n, n_tokens in enumerate(counts) if n_tokens <= limit)
        assert row.prefix_tokens == count(text[:limit])
        assert (row.truncated, row.fitting_tokens) == (
            text[:max_length],
            counts[max_length],
        )


def test_handles_edge_case_rows_and_empty_table(spark):
    result = count_byte_tokens(documents(spark, make_edge_case_rows(), n_tokens="old"))
    expected = [
        (n, len((text or "").encode()), count(text))
        for n, text in make_edge_case_rows()
    ]
    assert unordered(result.drop("text", "prefix_table").collect()) == unordered(
        expected
    )
    assert count_byte_tokens(documents(spark, [])).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text, deliberately corrupted for this test.
    corrupt_df = spark.range(1).select(lit(b"caf\xe9 x").cast("string").alias("text"))
    assert count_byte_tokens(corrupt_df).select("n_tokens").first() == (
        count("caf\ufffd x"),
    )


def test_query_matches_tokenizer_library(spark):
    result = queries.document_token_counts(spark, get_sample_dir()).drop(
        "fitting_chars"
    )
    expected = [
        (n, len(t.encode()), count(t), count(t) > 512) for n, t in read_sample_rows()
    ]
    assert unordered(result.collect()) == unordered(expected)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(
            documents(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        )
