"""Test that top-k neighbour search prunes candidates and still matches exhaustive scoring."""

import pickle
from itertools import batched, islice

import numpy as np
import pytest

from studymirror.llm import neighbours
from studymirror.llm.neighbours import (
    BlockIndex,
    Queries,
    TopKRanking,
    TileScorer,
    Tile,
)


def make_topic_weights(n_documents):
    """Build a document-term weight matrix with four topics, some shared terms and duplicate rows."""
    rng = np.random.default_rng(1)
    topics = np.arange(n_documents)[:, None] * 4 // n_documents
    term_probs = np.where(
        np.arange(800) % 4 == topics, 12 / (np.arange(800) + 12), 0.001
    )
    weights = rng.uniform(1, 2, term_probs.shape) * (
        rng.random(term_probs.shape) < term_probs
    )
    weights[1:300], weights[-1] = weights[0], 0
    return weights.astype("<f4")


def encode_sparse_vector(weights):
    terms = np.flatnonzero(weights).astype("<i4")
    return terms.tobytes(), weights[terms].tobytes()


def brute_force_top_k(weights, seeds, used, depth):
    scores = ((weights[seeds] > 0) @ weights[~used].T.astype(np.float64)).astype(
        np.float32
    )
    return np.flatnonzero(~used)[np.argsort(-scores, kind="stable")[:, :depth]]


@pytest.mark.parametrize("dense_terms", [neighbours.DENSE_TERMS, 5])
def test_score_bounds_prune_most_pairs_without_missing_neighbours(
    monkeypatch, dense_terms
):
    monkeypatch.setattr(neighbours, "DENSE_TERMS", dense_terms)
    weights = make_topic_weights(4000)
    seeds = np.arange(0, 1000, 10)
    n_scored_pairs = 0
    scorer = TileScorer(Queries.of([np.flatnonzero(weights[seed]) for seed in seeds]))
    ranking = TopKRanking(len(seeds), 10)
    documents = (
        (doc_number, *encode_sparse_vector(vector))
        for doc_number, vector in enumerate(weights)
    )
    for tile in map(Tile.of, batched(documents, neighbours.DOCUMENTS_PER_TILE)):
        for queries, scores in scorer.scores(tile, ranking.floors):
            ranking.offer(queries, tile.numbers, scores)
            n_scored_pairs += scores.size

    result = neighbours.MAX_DOCUMENT_NUMBER - (
        np.sort(ranking.highest())[:, ::-1] & neighbours.MAX_DOCUMENT_NUMBER
    )
    assert (
        result.tolist()
        == brute_force_top_k(weights, seeds, np.zeros(4000, bool), 10).tolist()
    )
    assert n_scored_pairs < len(seeds) * len(weights) / 2


@pytest.mark.parametrize("depth", [20, 5000])
def test_returns_top_k_unused_documents_regardless_of_block_order(spark, depth):
    weights = make_topic_weights(3000)
    rng = np.random.default_rng(2)
    rows = [
        (*divmod(n, 700), *encode_sparse_vector(weights[n]))
        for n in rng.permutation(3000).tolist()
    ]
    df = spark.createDataFrame(
        rows, "block long, row long, terms binary, weights binary"
    )
    index = BlockIndex(df.coalesce(2), np.array([*range(0, 3000, 700), 3000]))
    seeds = np.array([*range(0, 3000, 70), 2999])
    used = rng.random(3000) < 0.3
    expected = brute_force_top_k(weights, seeds, used, depth)
    assert index.best(seeds, used, depth).tolist() == expected.tolist()


@pytest.mark.parametrize("wanted, task_depths", [(3, [128]), (250, [128, 600])])
def test_walks_increase_search_depth_lazily_and_match_brute_force(
    spark, monkeypatch, wanted, task_depths
):
    weights = make_topic_weights(3000)
    requested_depths = []
    original_leading = BlockIndex._leading

    def spy_leading(*args):
        requested_depths.append(args[-1])
        return original_leading(*args)

    monkeypatch.setattr(BlockIndex, "_leading", spy_leading)
    rows = [(0, n, *encode_sparse_vector(vector)) for n, vector in enumerate(weights)]
    df = spark.createDataFrame(
        rows, "block long, row long, terms binary, weights binary"
    )
    index = BlockIndex(df.coalesce(2), np.array([0, 3000]))
    seeds = np.array([2000, 0, 1, 2, 900, 2999])
    used = np.arange(3000) % 7 == 0
    for neighbour_iter, top_k in zip(
        index.walks(seeds, used, 600), brute_force_top_k(weights, seeds, used, 600)
    ):
        selected = list(islice(neighbour_iter, wanted))
        assert selected == top_k[~used[top_k]][:wanted].tolist()
        used[selected] = True
    assert requested_depths == task_depths


def test_terms_of_long_seeds_are_not_collected_or_broadcast(spark, monkeypatch):
    rng, payload_sizes = np.random.default_rng(3), []
    weights = rng.uniform(-1, 1, (80, 40_000)).clip(0).astype("<f4")
    rows = [(0, n, *encode_sparse_vector(vector)) for n, vector in enumerate(weights)]
    df = spark.createDataFrame(
        rows, "block long, row long, terms binary, weights binary"
    )
    collect = type(df).collect
    broadcast = spark.sparkContext.broadcast

    def record_size(value):
        payload_sizes.append(len(pickle.dumps(value)))
        return value

    monkeypatch.setattr(type(df), "collect", lambda self: record_size(collect(self)))
    monkeypatch.setattr(
        spark.sparkContext, "broadcast", lambda value: broadcast(record_size(value))
    )
    seeds = np.arange(80)
    used = np.arange(80) % 3 == 0
    result = BlockIndex(df, np.array([0, 80])).best(seeds, used, 5)
    assert result.tolist() == brute_force_top_k(weights, seeds, used, 5).tolist()
    assert sum(payload_sizes) < len(rows[0][2])


def test_handles_empty_partitions_small_batches_and_duplicate_seeds(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(neighbours, "REQUEST_BYTES_PER_ROW", 50)
    weights = make_topic_weights(400)[-3:]
    rows = [(0, n, *encode_sparse_vector(vector)) for n, vector in enumerate(weights)]
    df = spark.createDataFrame(
        rows, "block long, row long, terms binary, weights binary"
    )
    seeds = np.array([1, 2, 1])
    used = np.array([False, True, False])
    result = BlockIndex(df.repartition(6, "row"), np.array([0, 3])).best(seeds, used, 5)
    assert result.tolist() == brute_force_top_k(weights, seeds, used, 5).tolist()
