"""Test root resolution, connected components and similarity joins against brute-force results."""

import random
from fractions import Fraction
from pathlib import Path

import pytest

from studymirror.operators.graphs import connected_components, resolve_roots
from studymirror.operators.similarity import generate_candidate_pairs, similarity_join
from studymirror.sources.scratch import materialize
from tests.support.tables import assert_same_rows


def test_resolve_roots_follows_long_chains_and_returns_null_for_cycles(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(70)]
    cycles = [("x", "y"), ("y", "z"), ("z", "x"), ("tail", "x"), ("p", "q"), ("q", "p")]
    actual_df = resolve_roots(
        spark.createDataFrame(chain + cycles, "node string, target string")
    )

    expected_roots = [(node, "c70", 70 - i) for i, (node, _) in enumerate(chain)]
    assert_same_rows(
        actual_df, expected_roots + [(node, None, None) for node, _ in cycles]
    )


@pytest.mark.parametrize("links_per_chunk", [1, 50])
def test_connected_components_of_path_star_and_cycle(
    spark, as_if_large, links_per_chunk
):
    rng = random.Random(1)
    path = rng.sample(range(150), 150)
    edges = list(zip(path, path[1:]))
    edges += [(299, leaf) for leaf in range(200, 299)] * 2
    edges += [(300, 301), (301, 302), (302, 300), (400, 400)]
    rng.shuffle(edges)
    actual_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_chunk
    )

    components = (range(150), range(200, 300), range(300, 303))
    assert_same_rows(
        actual_df, [(node, nodes[0]) for nodes in components for node in nodes[1:]]
    )


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(1, 3), Fraction(1)])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(2)

    def make_random_sets():
        weights = [1 / rank for rank in range(1, 25)]
        sizes = (rng.randrange(25) for _ in range(150))
        return [set(rng.choices(range(24), weights, k=size)) for size in sizes]

    def make_df(sets):
        return spark.createDataFrame(
            enumerate(map(list, sets)), "id long, items array<long>"
        )

    left = make_random_sets()
    right = make_random_sets()
    expected = [
        (left_id, right_id, len(left_set & right_set) / len(left_set | right_set))
        for left_id, left_set in enumerate(left)
        for right_id, right_set in enumerate(right)
        if left_set
        and Fraction(len(left_set & right_set), len(left_set | right_set)) >= threshold
    ]
    assert expected
    actual_df = similarity_join(make_df(left), make_df(right), threshold)
    assert_same_rows(actual_df, expected)


def test_frequent_items_do_not_cause_quadratic_candidate_growth(spark):
    def count_candidates(num_studies):
        rng = random.Random(3)
        rows = [
            (
                set_id % 2 == 0,
                set_id,
                [field * 100 + rng.randrange(25) for field in range(10)],
            )
            for set_id in range(num_studies)
        ]
        sets_df = spark.createDataFrame(
            rows, "on_left boolean, set long, items array<long>"
        )
        return generate_candidate_pairs(sets_df, Fraction(3, 5), materialize).count()

    # Two-item signatures would produce over 100,000 joined rows for the larger input.
    small_count = count_candidates(2000)
    large_count = count_candidates(8000)
    assert large_count <= 6 * max(small_count, 1)


def test_iterative_algorithms_clean_up_intermediate_checkpoints(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    chain_df = spark.createDataFrame(
        [(n, n + 1) for n in range(9)], "node long, target long"
    )
    resolve_roots(chain_df)
    connected_components(chain_df, links_per_chunk=1)
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 2
