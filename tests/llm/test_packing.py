"""Packing preserves every token, minimizes padding and groups related documents."""

import math
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from studymirror.llm import packing, queries
from studymirror.llm.packing import (
    CorpusStatistics,
    InvertedIndex,
    TermCounts,
    pack_sequences,
)
from studymirror.llm.queries import WORD_TOKENIZER
from studymirror.llm.tokenizer import resolve_tokenizer_path
from tests.llm.corpus import (
    TextGenerator,
    documents,
    encode_with_library,
    make_edge_case_rows,
    get_sample_dir,
    read_sample_rows,
)


def pack(docs, **options):
    return pack_sequences(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), 2, **options
    ).collect()


def ids_to_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def validate_and_group_pieces(pieces, window):
    """Group pieces by sequence, asserting that they fit the window with no gaps or overlaps."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        sequence = sequences[piece.sequence_id]
        assert piece.offset == (
            sequence[-1].offset + sequence[-1].length if sequence else 0
        )
        assert piece.length > 0 and piece.offset + piece.length <= window
        sequence.append(piece)
    return list(sequences.values())


def test_query_packs_each_token_once_with_minimal_padding(spark):
    pieces = queries.packed_pieces(spark, get_sample_dir()).collect()
    ids_by_doc = {
        doc_id: [*encode_with_library(WORD_TOKENIZER, text), 2]
        for doc_id, text in read_sample_rows()
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_to_bytes(token_ids[piece.start :][: piece.length])
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert len(validate_and_group_pieces(pieces, 4096)) == math.ceil(
        packed_counts.total() / 4096
    )


def test_edge_case_rows_round_trip_across_shards(spark):
    rows = make_edge_case_rows()
    pieces = pack(
        documents(spark, rows, shard=1, start=2), window=100, shard_bytes=200_000
    )
    actual = []
    for piece in (
        piece
        for sequence in validate_and_group_pieces(pieces, 100)
        for piece in sequence
    ):
        if piece.start == 0:
            actual.append((piece.doc_id, bytearray()))
        actual[-1][1].extend(piece.ids)
    expected = Counter(
        (n, ids_to_bytes([*encode_with_library(WORD_TOKENIZER, t), 2])) for n, t in rows
    )
    assert Counter((doc_id, bytes(ids)) for doc_id, ids in actual) == expected


@pytest.mark.parametrize("shard_bytes, least_share", [(10_000_000, 0.9), (60_000, 0.5)])
def test_seed_is_followed_by_same_topic_documents(spark, shard_bytes, least_share):
    """The random baseline is 1 in 20. Small shards contain only a few documents per topic."""
    generator, num_topics = TextGenerator(1), 20
    topic_terms = [
        [f"topic{topic}term{n}" for n in range(15)] for topic in range(num_topics)
    ]
    texts = [
        generator.words(30) + generator.sample(topic_terms[n % num_topics], 8)
        for n in range(1000)
    ]
    pieces = pack(
        documents(spark, map(" ".join, texts)), window=512, shard_bytes=shard_bytes
    )
    topic_matches = [
        piece.doc_id % num_topics == seed.doc_id % num_topics
        for seed, *neighbours in validate_and_group_pieces(pieces, 512)
        for piece in neighbours
    ]
    assert sum(topic_matches) / len(topic_matches) > least_share


def test_near_duplicates_are_assigned_to_same_shard(spark):
    generator = TextGenerator(3)
    texts = [generator.text(80) for _ in range(300)]
    docs = documents(spark, texts + [generator.edited(text, 3) for text in texts])
    shards = {
        piece.doc_id: piece.sequence_id >> 32
        for piece in pack(docs, shard_bytes=20_000)
    }
    assert len(set(shards.values())) > 10
    assert sum(shards[n] == shards[n + 300] for n in range(300)) > 0.85 * 300


def test_heavily_duplicated_text_is_spread_across_shards(spark):
    pieces = pack(documents(spark, ["the same text"] * 6000), shard_bytes=400_000)
    assert max(Counter(piece.sequence_id >> 32 for piece in pieces).values()) < 2000


def test_seed_retrieves_top_unused_neighbours_across_corpus(spark, monkeypatch):
    """Block-wise retrieval matches a single global index, even if a seed needs multiple passes."""
    generator = TextGenerator(4)
    texts = [generator.text(generator.randint(5, 60)) for _ in range(40)]
    docs = documents(spark, [*texts, *texts[:10], None, "?"])
    expected = pack(docs, window=1024, shard_bytes=10_000_000)
    monkeypatch.setattr(packing, "SHARD_BYTES", 4_000)
    monkeypatch.setattr(packing, "NEIGHBOURS_PER_PASS", 8)
    assert sorted(pack(docs, window=1024)) == sorted(expected)


def test_seed_retrieves_all_duplicates_in_multi_shard_corpus(spark):
    generator = TextGenerator(5)
    common_terms = [f"w{n}" for n in range(40)]
    texts = [" ".join(generator.sample(common_terms, 6)) for _ in range(14_000)]
    texts[::700] = [texts[0]] * 20
    sequences = validate_and_group_pieces(
        pack(documents(spark, texts), window=8_000), 8_000
    )
    (seed_sequence,) = (
        seq for seq in sequences if (seq[0].doc_id, seq[0].start) == (0, 0)
    )
    assert [piece.doc_id for piece in seed_sequence[:20]] == [*range(0, 14_000, 700)]


def test_edge_case_rows_round_trip_across_chains(spark, monkeypatch):
    monkeypatch.setattr(packing, "SHARD_BYTES", 200_000)
    generator = TextGenerator(6)
    rows = [
        *make_edge_case_rows(),
        *((1000 + n, generator.text(20)) for n in range(800)),
    ]
    pieces = pack(documents(spark, rows), window=100)
    actual = []
    for piece in (
        piece
        for sequence in validate_and_group_pieces(pieces, 100)
        for piece in sequence
    ):
        if piece.start == 0:
            actual.append((piece.doc_id, bytearray()))
        actual[-1][1].extend(piece.ids)
    expected = Counter(
        (n, ids_to_bytes([*encode_with_library(WORD_TOKENIZER, t), 2])) for n, t in rows
    )
    assert Counter((doc_id, bytes(ids)) for doc_id, ids in actual) == expected
    assert len({piece.sequence_id >> 32 for piece in pieces}) > 128


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_multi_block_corpus_is_tokenized_once(spark, monkeypatch, end_id):
    tokenized_count = spark.sparkContext.accumulator(0)
    original_token_ids = packing._token_ids

    def token_ids_spy(rows, *args):
        tokenized_count.add(len(rows))
        return original_token_ids(rows, *args)

    monkeypatch.setattr(packing, "SHARD_BYTES", 4_000)
    monkeypatch.setattr(packing, "_token_ids", token_ids_spy)
    generator = TextGenerator(8)
    rows = [(n * 7 % 30, generator.text(5 + n)) for n in range(30)]
    pieces = pack_sequences(
        documents(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), end_id, 10_000
    )
    actual = sorted((piece.doc_id, piece.ids) for piece in pieces.collect())
    expected = [
        (n, ids_to_bytes([*encode_with_library(WORD_TOKENIZER, t), end_id]))
        for n, t in sorted(rows)
    ]
    assert actual == expected
    assert tokenized_count.value == len(rows)


def test_duplicates_with_only_common_terms_are_assigned_to_same_shard(spark):
    generator = TextGenerator(7)
    common_terms = [f"w{n}" for n in range(20)]
    texts = [" ".join(generator.sample(common_terms, 3)) for _ in range(1500)]
    pieces = pack(documents(spark, texts * 2), shard_bytes=400_000)
    shards = {piece.doc_id: piece.sequence_id >> 32 for piece in pieces}
    assert len(set(shards.values())) > 1
    assert all(shards[n] == shards[n + 1500] for n in range(1500))


def test_inverted_index_returns_bm25_scores(spark):
    generator = TextGenerator(2)
    texts = [generator.text(generator.randint(0, 40)) for _ in range(60)]
    term_counts = [Counter(t.split()) for t in texts]
    avg_length = np.mean([len(t.split()) for t in texts])

    def score_term(term, tf):
        doc_freq = sum(term in counts for counts in term_counts)
        idf = math.log(1 + (len(texts) - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * 2.2
            * tf[term]
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / avg_length))
        )

    unnormalized_texts = [text.upper().replace(" ", ", ") for text in texts]
    corpus_stats = CorpusStatistics.of(
        documents(spark, unnormalized_texts).select("text")
    )
    index = InvertedIndex(
        TermCounts.of(pa.array(texts[:25]), pa.array(texts[25:])), corpus_stats
    )
    for seed in range(0, 60, 7):
        expected = [
            sum(score_term(term, tf) for term in term_counts[seed])
            for tf in term_counts
        ]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-4)


@pytest.mark.parametrize("texts", [[], [None, "", "?"]])
def test_handles_table_without_terms(spark, texts):
    assert sorted(piece.doc_id for piece in pack(documents(spark, texts))) == [
        *range(len(texts))
    ]
