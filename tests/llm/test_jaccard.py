"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import pytest

from studymirror.llm import jaccard, queries
from studymirror.llm.jaccard import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    get_sample_dir,
    read_sample_rows,
    make_shingles,
    similar_pairs,
    unordered,
)


def brute_force(rows, similarity):
    shingle_sets = [make_shingles(text, similarity.width) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for i, j in similar_pairs(shingle_sets, similarity.min_percent):
        merged = groups[i] | groups[j]
        for member in merged:
            groups[member] = merged
    return [
        (row[0], len(s), min(rows[n][0] for n in g))
        for row, s, g in zip(rows, shingle_sets, groups)
    ]


def make_near_duplicates(seed):
    """Generate chains of edited texts with sizes on both sides of the size band boundaries."""
    generator = TextGenerator(seed)
    texts = list(EDGE_CASE_TEXTS)
    for length, n_variants in [
        (3, 6),
        (8, 10),
        (34, 30),
        (67, 200),
        (130, 80),
        (258, 20),
    ]:
        variants = [generator.text(length)]
        for _ in range(n_variants):
            variants.append(
                generator.edited(
                    generator.choice(variants), generator.randint(0, 1 + length // 30)
                )
            )
        texts += [*variants, variants[0].upper(), variants[0].replace(" ", "\t\n")]
    return list(zip(generator.sample(range(-999, 999), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85, tile_size=5), SimilarityConfig(2, 60)]
)
def test_groups_match_brute_force(spark, similarity):
    rows = make_near_duplicates(similarity.width)
    result = jaccard.find_similar_groups(documents(spark, rows), similarity)
    assert unordered(result.collect()) == unordered(brute_force(rows, similarity))


def test_groups_match_brute_force_when_bitmap_filter_prunes_nothing(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BITS_PER_SHINGLE", 0)
    rows = make_near_duplicates(7)
    similarity = SimilarityConfig(tile_size=16)
    result = jaccard.find_similar_groups(documents(spark, rows), similarity)
    assert unordered(result.collect()) == unordered(brute_force(rows, similarity))


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = sorted(make_near_duplicates(3))
    canonical_ids = {}
    for doc_id, text in rows:
        canonical_ids.setdefault(make_shingles(text, 5) or doc_id, doc_id)
    shingle_sets = [key for key in canonical_ids if isinstance(key, frozenset)]
    pairs = (
        (shingle_sets[i], shingle_sets[j]) for i, j in similar_pairs(shingle_sets, 80)
    )
    expected = [
        (canonical_ids[a], canonical_ids[b], len(a & b) / len(a | b)) for a, b in pairs
    ]

    edges, members = jaccard.find_similar_pairs(
        documents(spark, rows), SimilarityConfig(tile_size=7)
    )
    assert len(expected) > 100
    assert unordered(edges.collect()) == unordered(expected)
    assert dict(members.collect()) == {
        n: canonical_ids[make_shingles(t, 5) or n] for n, t in rows
    }


def test_query_matches_brute_force(spark):
    result = queries.similar_documents(spark, get_sample_dir())
    assert result.dtypes == [
        (n, "bigint") for n in ("doc_id", "n_shingles", "component_id")
    ]
    assert unordered(result.collect()) == unordered(
        brute_force(read_sample_rows(), SimilarityConfig(4, 85))
    )


def test_keeps_one_row_per_group_with_long_texts_duplicate_rows_and_null_ids(spark):
    generator = TextGenerator(5)
    long_text = generator.text(200_000)
    short_text = generator.text(40)
    retained_rows = [
        (1, long_text),
        (4, short_text),
        (None, "alone"),
        (7, ""),
        (8, None),
    ]
    duplicate_rows = [
        (2, generator.edited(long_text, 500)),
        (None, short_text),
        (9, short_text.upper()),
    ]
    duplicate_rows.append((4, short_text))
    docs = documents(
        spark, retained_rows + duplicate_rows, document="d", row="r", leader="l"
    )
    result = jaccard.drop_near_duplicates(docs)
    assert unordered(result.collect()) == unordered(
        (*row, *"drl") for row in retained_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert jaccard.find_similar_groups(documents(spark, [])).collect() == []
