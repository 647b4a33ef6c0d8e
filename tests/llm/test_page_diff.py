"""Tests for main-text extraction: markup-based and diff-based boilerplate removal."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studymirror.llm import queries
from studymirror.llm.html_lines import FURNITURE, parse_page
from studymirror.llm.page_diff import (
    longest_common_subsequence,
    extract_main_text,
    host_and_path,
)
from tests.llm.corpus import TextGenerator, get_sample_dir, read_sample_table, unordered


def content(page):
    lines, kinds, _ = parse_page(page)
    return [line for line, kind in zip(lines, kinds) if kind != FURNITURE]


def extract_texts(spark, pages):
    """Return the extracted main text for each (url, html) pair, in input order."""
    rows = [(page_id, *page, "clashing") for page_id, page in enumerate(pages)]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    result = sorted(extract_main_text(pages_df).collect())
    assert all(row.n_chars == len(row.text) for row in result)
    return [row.text for row in result]


def make_plain_page(*lines):
    """Build a page with one div per line and no semantic markup."""
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a &amp;lt; b&nbsp; &#x1F600;\n c<b>d</b> <i>e<p>f",
            ["a &lt; b 😀 cd e", "f"],
        ),
        ("one<br>two<br> <br>three<hr>1 < 2", ["one two", "three", "1 < 2"]),
        (
            '<title>t</title><SCRIPT>x="</p>"</Script><!-- <p>c --><p title="a>b">d',
            ["d"],
        ),
        (
            "<p>a</p><div hidden>b</div><p style='display: none'>c<p>d<!-- open",
            ["a", "d"],
        ),
        ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", ["a", "b", "c", "d"]),
        (
            "<header>a</header><nav>b</nav><p>c<aside>d</aside><form>e</form><footer>f",
            ["c"],
        ),
        (
            '<div class="cookieBanner">a</div><p class="lead shadow">b<div id=comments><p>c',
            ["b"],
        ),
        (
            "<p><a href=x>Home</a> | <a href=y>News</a><p>See <a href=z>this</a>.",
            ["See this."],
        ),
        (
            "<p>a<article><header><h1>b</h1>by c</header><p>d<article>e</article>",
            ["b", "d"],
        ),
        (
            "<article><h1>a</h1><p>b</article><article><h2>more</h2></article>",
            ["a", "b"],
        ),
        (
            '<form><div class="sidebar-left"><h1>a</h1><p>the text<div class=ad>b',
            ["a", "the text"],
        ),
        (
            "<div><div>a</div><div><h1>b</h1><p>the text</div><p>c</div>",
            ["b", "the text"],
        ),
        ("<body class=nav-open>a<main><p>b<span class=ad>c</span> d</main>e", ["b d"]),
    ],
)
def test_extracts_content_from_markup(page, expected):
    assert content(page) == expected


@pytest.mark.parametrize(
    "piece", ["<div>", "<a x='", "<!--", "</b>", "<p><b>", "<", "<nav>"]
)
def test_parses_long_malformed_markup_in_linear_time(piece):
    assert content("start<hr>&#" + "1" * 5000 + piece * 100_000)[0] == "start"


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 4), max_size=14), st.lists(st.integers(0, 5), max_size=14)
)
def test_alignment_is_longest_common_subsequence(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for n, right_item in enumerate(right):
            row.append(
                prev_row[n] + 1
                if left_item == right_item
                else max(row[n], prev_row[n + 1])
            )

    indices = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == row[-1]
    assert all(left[index] in remaining for index in indices)


def test_equivalent_urls_normalize_to_same_host_and_path():
    urls = [
        "http://www.Example.org:80/a/?y=2&x=1#top",
        "//example.org/a?x=1&utm_id=3&y=2",
    ]
    assert set(map(host_and_path, urls)) == {("example.org", "/a?x=1?y=2")}


def test_removes_unmarked_boilerplate_per_host_and_section(spark):
    generator = TextGenerator(1)
    pages = []
    expected = []
    for host in ("one.example", "two.example"):
        for section, num_pages in (("blog", 30), ("shop", 5), ("wiki", 9)):
            for i in range(num_pages):
                body = [generator.text(12), generator.text(20)]
                page = make_plain_page(
                    f"Welcome to {host}", body[0], f"More {section}", body[1], "Imprint"
                )
                pages.append((f"https://{host}/{section}/{i}", page))
                expected.append("\n\n".join(body))
    assert extract_texts(spark, pages) == expected


def test_shared_lines_require_same_order_and_host(spark):
    pages = [
        ("http://a.example/1", make_plain_page("top", "menu", "first", "moved")),
        ("http://a.example/2", make_plain_page("moved", "top", "menu", "second")),
        ("http://b.example/1", make_plain_page("top", "menu", "third")),
    ]
    assert extract_texts(spark, pages) == [
        "first\n\nmoved",
        "moved\n\nsecond",
        "top\n\nmenu\n\nthird",
    ]


def test_duplicate_pages_keep_their_content(spark):
    story, other_story = (
        f"<title>{n}</title>" + make_plain_page("menu", f"long story {n}")
        for n in (1, 2)
    )
    pages = [
        (f"http://a.example/{path}", story)
        for path in ("1", "1", "1#top", "1.html", "1/amp")
    ]
    pages += [
        ("http://a.example/1/print", story + "date"),
        ("http://a.example/2", other_story),
    ]
    texts = extract_texts(spark, pages)
    assert (
        all("long story 1" in text for text in texts[:-1])
        and texts[-1] == "long story 2"
    )


def test_removes_article_text_only_if_shared_by_all_compared_pages(spark):
    def make_page(number):
        quote = "<p>A quotation" if number < 3 else ""
        return f"<article><h1>Title {number}</h1>{quote}<p>Text {number}<p>Tell your friends"

    texts = extract_texts(
        spark,
        [(f"http://a.example/{number}", make_page(number)) for number in range(6)],
    )
    assert (texts[1], texts[4]) == (
        "Title 1\n\nA quotation\n\nText 1",
        "Title 4\n\nText 4",
    )


def test_handles_nulls_long_page_and_empty_table(spark):
    lines = [f"line {number}" for number in range(100_000)]
    pages = [
        (None, None),
        (None, "a"),
        ("", "a"),
        ("x://[", ""),
        ("http://a/1", make_plain_page(*lines)),
    ]
    pages.append(("http://a/2", make_plain_page(*lines[:3], "own")))
    assert extract_texts(spark, pages) == [
        "",
        "a",
        "a",
        "",
        "\n\n".join(lines[3:]),
        "own",
    ]
    assert extract_texts(spark, []) == []


def test_query_extracts_articles_from_sample_pages(spark):
    def build_expected_row(page):
        article_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = (re.sub("<.*?>", "", block) for block in re.split("<p>", article_html))
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        return page["page_id"], page["url"], text, len(text)

    result = queries.page_texts(spark, get_sample_dir()).drop("n_shared_lines")
    assert unordered(result.collect()) == unordered(
        map(build_expected_row, read_sample_table("pages"))
    )
