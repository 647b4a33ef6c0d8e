"""Test BPE encoding and decoding against the tokenizers library."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studymirror.llm import bpe, queries, tokenizer
from studymirror.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from studymirror.llm.tokenizer import (
    WordCache,
    WordTokenizer,
    pretokenize,
    resolve_tokenizer_path,
)
from studymirror.runtime import session_settings
from tests.llm.corpus import (
    EDGE_CASE_FRAGMENTS,
    documents,
    encode_with_library,
    library_tokenizer,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_rows,
    sha256,
    unordered,
)

TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
).map("".join)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_per_word_encoding_matches_full_text_encoding(name):
    word_tokenizer = WordTokenizer(resolve_tokenizer_path(name))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, min_size=1, max_size=3))
    def assert_matches_library(texts):
        words = pretokenize(pa.array(texts))
        ids = words.expand(word_tokenizer.encode(words.vocabulary)).to_pylist()
        assert ids == [encode_with_library(name, text) for text in texts]

    assert_matches_library()


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_encodes_edge_case_rows_across_multiple_blocks(spark, name):
    rows = make_edge_case_rows()
    docs = documents(spark, rows, block=1, ids="old", word="w")
    result = bpe.encode(docs, resolve_tokenizer_path(name), block_bytes=300_000)
    assert unordered(result.collect()) == unordered(
        (n, encode_with_library(name, t)) for n, t in rows
    )


def test_word_table_deduplicates_words(spark):
    words = documents(spark, ["a", " unlikelier", "a"] * 5).withColumnRenamed(
        "text", "word"
    )
    rows = bpe.build_word_table(words, resolve_tokenizer_path(BYTE_TOKENIZER)).collect()
    assert unordered(rows) == [
        (w, encode_with_library(BYTE_TOKENIZER, w)) for w in (" unlikelier", "a")
    ]


def test_decoding_matches_library_across_batch_boundaries(spark):
    emoji_ids = encode_with_library(BYTE_TOKENIZER, "a😀b <|endoftext|>" * 9)
    id_lists = [
        emoji_ids,
        emoji_ids,
        emoji_ids[:2],
        emoji_ids[2:],
        list(range(300)),
        [],
        None,
        [999_999, 64],
    ]
    rows = [("same id", ids, "old") for ids in id_lists]
    encoded = spark.createDataFrame(
        rows, "piece string, ids array<int>, decoded string"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result = bpe.decode(
            encoded.coalesce(2), resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
    decode = library_tokenizer(BYTE_TOKENIZER).decode
    expected = [
        ("same id", decode(ids or [], skip_special_tokens=False)) for ids in id_lists
    ]
    assert unordered(result) == unordered(expected)


def test_round_trip_query_hashes_match_library_ids_and_original_text(spark):
    expected = []
    for doc_id, text in read_sample_rows():
        ids = encode_with_library(BYTE_TOKENIZER, text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    result = queries.token_round_trip(spark, get_sample_dir())
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert unordered(result.collect()) == unordered(expected)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_round_trip_handles_empty_and_null_input(spark, texts):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    result = bpe.decode(bpe.encode(documents(spark, texts), path), path)
    assert unordered(result.collect()) == [(n, "") for n in range(len(texts))]


def test_word_cache_returns_correct_results_when_full(monkeypatch):
    monkeypatch.setattr(tokenizer, "MEMO_BYTES", 70)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = WordCache(compute_lengths)
    for words in (["a", "bb"], ["ccc", "a", "dddd", "eeeee"], ["bb", "ccc"]):
        assert cache(pa.array(words, pa.large_string())).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == ["a", "bb", "ccc", "dddd", "eeeee", "ccc"]


def test_rejects_tokenizer_incompatible_with_per_word_encoding(tmp_path):
    config = json.loads(library_tokenizer(BYTE_TOKENIZER).to_str())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixing.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(str(tmp_path / "prefixing.json"))
