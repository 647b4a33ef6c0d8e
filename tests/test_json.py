"""Test JSON parsing, canonicalization and edits. The malformed inputs are synthetic."""

import json
from functools import partial

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, md5

from studymirror.functions import json_trees
from studymirror.functions.json_edits import (
    NormalizationRules,
    merge_patch,
    normalize,
    sort_json_array,
)
from studymirror.functions.json_values import (
    canonical,
    distinct_member_values,
    is_of_type,
    member,
    parse_document,
    peek_path,
    text_at,
)
from studymirror.operators.components import split_components
from tests.brute_force import basics as b
from tests.support.inputs import make_snapshot

FIELD_NAMES = st.sampled_from(["a", "b", "B", "id", "a1"])
SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(10**25), 10**25),
    st.floats(1e-12, 1e25),
    st.text('ab1eE.,}"\\/\n\t\r é😀', max_size=8),
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=4) | st.dictionaries(FIELD_NAMES, inner),
    max_leaves=9,
)
DOCUMENTS = st.dictionaries(FIELD_NAMES, VALUES)
TERMS = st.dictionaries(
    FIELD_NAMES, st.text('a !"]/\\\n\x7f\uffff😀', max_size=3) | st.just("null")
)
BATCHES = st.lists(DOCUMENTS, min_size=15, max_size=15)
HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def evaluate(spark, texts, build_expr):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(build_expr(col("text"))).collect()]


def edited(spark, texts, transform=canonical):
    return evaluate(spark, texts, lambda text: transform(parse_document(text)))


def test_parser_accepts_only_a_single_valid_object(spark):
    texts = [
        None,
        "",
        " ",
        "[]",
        '"a"',
        "{",
        "{} x",
        "{}{}",
        "{},0]",
        "{}]",
        "{},1",
        '{"a":01}',
    ]
    texts += ['{"a":1,}', '{"a":"\n"}', '{"a":Infinity}', "\x0c{}", "{} ", '{"a":01e1}']
    texts += ["{1e40:1}", '{"a":0%s}' % ("1" * 40)]
    assert edited(spark, texts) == [None] * len(texts)
    assert [json_trees.load_document(text) for text in texts] == [None] * len(texts)
    assert edited(spark, ["{}", ' \t\r\n{ "a" : 1 }\r\n']) == ["{}", '{"a":1}']


@pytest.mark.parametrize(
    ("given_text", "canonical_text"),
    [
        ("[1.50,1.0,-0.0,100.0]", "[1.5,1,0,100]"),
        ("[1e3,-1.25E+2,12.5e-1,1e-7,0e0]", "[1000,-125,1.25,0.0000001,0]"),
        ("1.234567890123456789012345e5", "123456.7890123456789012345"),
        ("[1e40,-1e-40,12e300]", f"[1{'0' * 40},-0.{'0' * 39}1,12{'0' * 300}]"),
        (f"[{'1' * 39}2,1.{'0' * 50},0.{'7' * 45}00]", f"[{'1' * 39}2,1,0.{'7' * 45}]"),
        (f'["{"1" * 50}",{"9" * 38},1E+99999]', f'["{"1" * 50}",{"9" * 38},1E+99999]'),
        pytest.param("8" * 5000, "8" * 5000, id="5000 digits"),
        ('["1e3, 2",1e3]', '["1e3, 2",1000]'),
        (r'"é\/😀\u0009"', r'"é/😀\t"'),
        (r'"\u001f \\u001f"', r'"\u001F \\u001f"'),
        ('{"b":1,"B":2,"a":[2,1]}', '{"B":2,"a":[2,1],"b":1}'),
    ],
)
def test_canonical_text(spark, given_text, canonical_text):
    assert edited(spark, [f'{{"v":{given_text}}}']) == [f'{{"v":{canonical_text}}}']
    assert json_trees.canonical_text(json_trees.load(given_text)) == canonical_text


@HYPOTHESIS_SETTINGS
@given(BATCHES)
def test_spark_and_python_produce_same_canonical_text(spark, documents):
    texts = [json.dumps(document, indent=1) for document in documents]
    expected = [b.canonical(b.parse(text)) for text in texts]
    assert edited(spark, texts) == expected
    assert [
        json_trees.canonical_text(json_trees.load(text)) for text in texts
    ] == expected


@HYPOTHESIS_SETTINGS
@given(BATCHES, DOCUMENTS)
def test_merge_patch_follows_spec_and_is_idempotent(spark, documents, patch):
    texts = [json.dumps(d) for d in documents]
    exact_patch = b.parse(json.dumps(patch))
    expected = [
        b.canonical(b.apply_merge_patch(b.parse(text), exact_patch)) for text in texts
    ]
    assert (
        edited(spark, texts + expected, lambda d: merge_patch(d, patch)) == expected * 2
    )


@pytest.mark.parametrize(
    "text",
    [
        json.dumps({"long": 'a"\\\n😀' * 200_000, "n": 1e-7}),
        json.dumps({"wide": [{"id": "x" * 200}] * 100_000}),
        '{"a":[' * 150 + "1e1" + "]}" * 150,
    ],
    ids=["many escapes", "20 MB", "300 deep"],
)
def test_parses_large_and_deeply_nested_documents_without_truncation(spark, text):
    expected = b.md5(b.canonical(b.parse(text)))
    assert edited(spark, [text, text[:-1]], lambda d: md5(canonical(d))) == [
        expected,
        None,
    ]
    assert b.md5(json_trees.canonical_text(json_trees.load_document(text))) == expected


def test_high_precision_numbers_keep_numeric_type(spark):
    digits = "1234567890" * 4
    texts = [f'{{"a":[{{"id":{digits}}},{{"id":"2"}}],"n":{digits}}}']
    sorted_array = f'[{{"id":"2"}},{{"id":{digits}}}]'
    assert edited(spark, texts, lambda d: sort_json_array(member(d, "a"), "id")) == [
        sorted_array
    ]
    assert edited(
        spark, texts, lambda d: distinct_member_values(member(d, "a"), "id")
    ) == [[digits, "2"]]
    assert edited(spark, texts, lambda d: is_of_type(member(d, "n"), "STRING")) == [
        False
    ]
    assert evaluate(spark, texts, lambda text: canonical(peek_path(text, "n"))) == [
        digits
    ]
    for path in "an":
        expected = b.get_text(b.parse(texts[0]), path)
        assert edited(spark, texts, partial(text_at, path=path)) == [expected]


def test_excessive_nesting_returns_null_without_crashing(spark):
    text = '{"a":' * 100_000 + "1" + "}" * 100_000
    assert edited(spark, [text]) == evaluate(spark, [text], json_trees.leaves) == [None]


def test_merge_patch_supports_keys_with_dots_and_quotes(spark):
    patch = {"a.b": {"x": 1}, "it's": {"y": None}}
    result = edited(
        spark, ["""{"a.b":{"k":0},"it's":{"y":1}}"""], lambda d: merge_patch(d, patch)
    )
    assert result == ["""{"a.b":{"k":0,"x":1},"it's":{}}"""]


def test_peek_path_distinguishes_strings_from_other_json_types(spark):
    values = ['"7"', "7", "1e2", '"true"', "true", r'"{\"b\": 1}"', '{"c":1, "b":2}']
    values += ['"null"', '""']
    texts = [f'{{"x":{{"a":0}},"a":{value}}}' for value in values] + ['{"x":{"a":1}}']
    result = evaluate(spark, texts, lambda text: canonical(peek_path(text, "a")))
    assert result == [b.canonical(b.get_path(b.parse(text), "a")) for text in texts]


def test_paths_do_not_traverse_arrays_or_json_encoded_strings(spark):
    texts = [
        '{"a":[{"b":1}]}',
        r'{"a":"{\"b\":1}"}',
        '{"a":{"B":1}}',
        '{"a":{"b":null}}',
    ]
    assert edited(spark, texts, lambda document: text_at(document, "a.b")) == [None] * 4
    assert (
        evaluate(spark, texts, lambda text: canonical(peek_path(text, "a.b")))
        == [None] * 4
    )


def test_arrays_sort_by_key_text_with_missing_keys_last(spark):
    array = '[{"id":9},5,{"id":null},{"id":"D9","t":2},{"id":10},{"id":"D9","t":1},{"id":9}]'
    result = edited(
        spark, [f'{{"a":{array}}}'], lambda d: sort_json_array(member(d, "a"), "id")
    )
    assert result == [
        '[{"id":"D9","t":1},{"id":"D9","t":2},{"id":10},{"id":9},{"id":9},5,{"id":null}]'
    ]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(TERMS) | st.lists(TERMS | VALUES), min_size=15, max_size=15))
def test_string_map_arrays_and_mixed_arrays_sort_consistently(spark, arrays):
    texts = [json.dumps({"a": array}) for array in arrays]
    expected = [
        b.canonical(b.sort_browse_array(b.parse(text)["a"], "meshes")) for text in texts
    ]
    assert (
        edited(spark, texts, lambda d: sort_json_array(member(d, "a"), "id"))
        == expected
    )


def test_normalization_rules_apply_only_to_configured_paths(spark):
    rules = NormalizationRules.of(
        ignored=["a.x"], unordered=["b.list"], without_nulls=["b"]
    )
    texts = [
        '{"a":{"x":1},"x":1,"b":{"list":[2,1,2],"n":null,"o":{"n":null},"other":[2,1]}}',
        '{"a":[{"x":1}],"b":{"list":"21"}}',
    ]
    expected = [
        '{"a":{},"b":{"list":[1,2,2],"o":{"n":null},"other":[2,1]},"x":1}',
        '{"a":[{"x":1}],"b":{"list":"21"}}',
    ]
    assert (
        edited(spark, texts + expected, lambda d: normalize(d, rules)) == expected * 2
    )


def test_split_components_handles_minimal_and_malformed_documents(spark):
    rows = (
        split_components(make_snapshot(spark, '{"b":null}', "{} x"))
        .orderBy("core_hash")
        .collect()
    )
    assert rows[0] == (None,) * 7
    assert rows[1][1:4] == (
        '{"b":null}',
        '{"derivedSection":null}',
        '{"derivedSection":{"miscInfoModule":{"versionHolder":null}}}',
    )
