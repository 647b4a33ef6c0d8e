"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import pytest

from studymirror.llm import line_dedup, queries
from studymirror.llm.line_dedup import remove_duplicate_lines
from studymirror.sources import scratch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    get_sample_dir,
    read_sample_rows,
    similar_pairs,
    unordered,
    split_words,
)


def brute_force(rows, min_percent):
    lines = {doc_id: (text or "").split("\n") for doc_id, text in rows}
    line_keys = [
        (doc_id, n) for doc_id in sorted(lines) for n in range(len(lines[doc_id]))
    ]
    word_sets = [set(split_words(lines[doc_id][n])) for doc_id, n in line_keys]
    duplicate_keys = {line_keys[j] for _, j in similar_pairs(word_sets, min_percent)}
    for doc_id, text in rows:
        retained_lines = [
            line
            for n, line in enumerate(lines[doc_id])
            if (doc_id, n) not in duplicate_keys
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines[doc_id]) - len(
            retained_lines
        )


def make_near_duplicate_lines(generator, sizes):
    """Generate chains of lightly edited lines, so many pairs fall near any similarity threshold."""
    lines = []
    for length, n_variants in sizes:
        variants = [generator.text(length)]
        for _ in range(n_variants):
            variants.append(
                generator.edited(
                    generator.choice(variants), generator.randint(0, 1 + length // 9)
                )
            )
        lines += variants
    generator.shuffle(lines)
    return lines


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_removes_exactly_the_near_duplicates_of_earlier_lines(spark, percent):
    generator = TextGenerator(percent)
    lines = make_near_duplicate_lines(
        generator,
        [(n, 25) for n in (1, 2, 4, 5, 9, 10, 20, 70, 115, 400)] + [(30, 400)],
    )
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(generator.awkward(9) for _ in range(40)),
        "a b\tc\r\n\n \nc  b a\n\n",
    ]
    rows = list(zip(generator.sample(range(-500, 500), len(texts)), texts))
    result = remove_duplicate_lines(documents(spark, rows), percent)
    assert unordered(result.collect()) == unordered(brute_force(rows, percent))


def test_query_matches_brute_force_without_python_udfs(spark, monkeypatch):
    plans = []
    original_write_table = scratch.write_table

    def spy_write_table(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write_table(df, path)

    monkeypatch.setattr(scratch, "write_table", spy_write_table)
    result = scratch.materialize(
        queries.deduplicated_lines(spark, get_sample_dir("sf0.001"))
    )
    assert unordered(result.collect()) == unordered(
        brute_force(read_sample_rows("sf0.001"), 80)
    )
    assert not any(
        node in plan for plan in plans for node in ("Python", "Arrow", "Cartesian")
    )
    # The word frequency table must be used as a lookup, not copied into every row.
    assert not any("AS levels" in plan for plan in plans)


def test_handles_long_lines_duplicate_rows_null_ids_and_column_name_collisions(spark):
    generator = TextGenerator(1)
    long_line = " ".join(f"w{n}" for n in range(60_000))
    rows = [(None, "first"), (1, long_line), (2, "a b\na b"), (2, "a b\na b")]
    rows.append((3, f"first\n{generator.edited(long_line, 100)}\nlast"))
    colliding_columns = {
        "document": "d",
        "row": "r",
        "numbers": "n",
        "a.b": "x",
        "N_LINES_REMOVED": "old",
    }
    result = remove_duplicate_lines(documents(spark, rows, **colliding_columns))
    assert result.columns == [
        "doc_id",
        "text",
        *list(colliding_columns)[:-1],
        "n_lines_removed",
    ]
    expected = [
        (None, "first", 0),
        (1, long_line, 0),
        (2, "a b", 1),
        (2, "a b", 1),
        (3, "last", 2),
    ]
    assert unordered(result.collect()) == unordered(
        (*e[:2], *"drnx", e[2]) for e in expected
    )


def test_word_count_hash_collisions_do_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CELL_BITS", 2)
    rows = list(
        enumerate(
            make_near_duplicate_lines(TextGenerator(2), [(5, 40), (12, 40), (40, 40)])
        )
    )
    result = remove_duplicate_lines(documents(spark, rows))
    assert unordered(result.collect()) == unordered(brute_force(rows, 80))


def test_prefix_filter_uses_rarest_words_as_join_keys(spark):
    # Any word order gives the correct result, but only rarest-first keeps the join small.
    common_words = " ".join(f"common{n}" for n in range(7))
    docs = documents(spark, [(n, f"{common_words} rare{n} odd{n}") for n in range(200)])
    keyed_docs = docs.select(*line_dedup._document_key("doc_id", "text"), "text")
    ranks = [
        rank
        for line in line_dedup._compute_signatures(keyed_docs, 80).collect()
        for rank in line.prefix
    ]
    assert len(set(ranks)) == len(ranks) == 400


def get_signature_plan(spark):
    docs = documents(spark, [(1, "a b a\nb c")])
    keyed_docs = docs.select(*line_dedup._document_key("doc_id", "text"), "text")
    return (
        line_dedup._compute_signatures(keyed_docs, 80)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )


def test_plan_has_no_union_between_explode_and_partial_count(spark):
    plan_above_explode = get_signature_plan(spark).partition("Generate explode")[0]
    assert (
        "Union" not in plan_above_explode[plan_above_explode.rindex("partial_count") :]
    )


def test_word_set_is_computed_once_with_codegen(spark):
    plan = get_signature_plan(spark)
    assert plan.count("array_except(") == 1
    assert "(array_except(" not in plan


def test_deduplicates_lines_within_document_with_null_id(spark):
    rows = [(None, "a b c d e\na b c d e f\ng\ng"), (1, "a b c d e\nh")]
    result = remove_duplicate_lines(documents(spark, rows))
    assert unordered(result.collect()) == unordered(
        [(None, "a b c d e\ng", 2), (1, "h", 1)]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []
