"""Extract main text by diffing each page against the pages with the nearest URLs.

Neighbouring pages on a site share a template, so lines they have in common and in the same order
are boilerplate, and the rest is content. This does not rely on markup. Boilerplate that a diff
cannot detect, such as adverts and comments that vary between pages, is removed where the markup
identifies it.
"""

import json
import re
import zlib
from collections.abc import Callable
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from studymirror.llm.batches import with_arrow_columns, column, text_of, values
from studymirror.llm.html_lines import ARTICLE_PROSE, FURNITURE, Page, parse_page
from studymirror.llm.ordering import with_global_rank
from studymirror.operators.skew import with_shuffle_hint
from studymirror.runtime import repartition_small_input
from studymirror.sources.scratch import materialize, workspace

URL = re.compile(
    r"\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)", re.I
)
# URL components that do not affect which page is identified.
DEFAULT_PORT = re.compile(r":(?:80|443)$")
TRACKING_PARAMETER = re.compile(r"(?:utm_\w+|fbclid|gclid|ref)(?:=|$)")
# Articles occasionally share a paragraph, so at least this many partners must match to remove one.
PARTNERS_AGAINST_PROSE = 4


def extract_main_text(
    pages: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
    n_partners: int = 4,
) -> DataFrame:
    """Return each page's id, URL, main ``text``, ``n_chars`` and ``n_shared_lines``.

    A page is paired with the ``n_partners`` pages on its host that share the longest path prefix,
    and aligned with each by the longest common subsequence of their lines. A line is removed if a
    majority of partners share it. Prose inside a marked-up article is removed only if all partners
    share it and there are at least ``PARTNERS_AGAINST_PROSE`` of them. Duplicates of the page under
    other URLs are excluded from the vote. The remaining lines are joined by blank lines.

    A page with no host, or the only page on its host, is cleaned using markup alone. Null HTML
    yields empty text. Pages sharing a URL are all extracted, but only one is used as a partner.
    """
    inputs = pages.select(column(page_id), column(url), text_of(html)).toDF(
        "id", "url", "html"
    )

    def parse_pages(serialize: Callable[[Page], bytes], output_col: str) -> DataFrame:
        def parse_batch(htmls: pa.Array, urls: pa.Array) -> tuple:
            hosts, paths = zip(*map(host_and_path, values(urls)))
            return hosts, paths, [serialize(parse_page(page)) for page in values(htmls)]

        schema = f"host string, path string, {output_col} binary"
        return with_arrow_columns(
            repartition_small_input(inputs),
            parse_batch,
            schema,
            col("html"),
            text_of("url"),
        )

    def extract_batch(packed: pa.Array, partners: pa.Array) -> tuple:
        pairs = zip(map(_deserialize_page, values(packed)), partners.to_pylist())
        texts, n_shared = zip(
            *(_remove_template_lines(page, outlines or []) for page, outlines in pairs)
        )
        return texts, list(map(len, texts)), n_shared

    with workspace(pages.sparkSession) as materialize_temp:
        partners = materialize(
            _pair_nearest_pages(
                parse_pages(_build_outline, "outline"), n_partners, materialize_temp
            )
        )
    # Both sides of this join use a plain shuffle, so Spark can split partitions skewed by a hot URL.
    paired = parse_pages(_pack, "page").join(
        with_shuffle_hint(partners), ["host", "path"], "left"
    )
    schema = "text string, n_chars long, n_shared_lines long"
    extracted = with_arrow_columns(
        paired, extract_batch, schema, col("page"), col("partners")
    )
    id_cols = [col("id").alias(page_id), col("url").alias(url)]
    return extracted.select(*id_cols, "text", "n_chars", "n_shared_lines")


def host_and_path(url: str) -> tuple[str, str]:
    """Return a URL's normalized host and its normalized path, including the query."""
    host, path, query = URL.match(url).groups()
    parameters = sorted(
        p for p in query.split("&") if p and not TRACKING_PARAMETER.match(p)
    )
    host = DEFAULT_PORT.sub("", host.lower()).removeprefix("www.")
    return host, "?".join([path.rstrip("/"), *parameters])


def longest_common_subsequence(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence (LCS), using linear memory."""
    common_items = set(left) & set(right)
    indices = [i for i, item in enumerate(left) if item in common_items]
    matches = _align(
        [left[i] for i in indices], [item for item in right if item in common_items]
    )
    return [indices[i] for i in matches]


def _align(left: list[int], right: list[int]) -> list[int]:
    """Match the common prefix and suffix directly, then run Hirschberg's algorithm on the rest."""
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    a = left[prefix_len : len(left) - suffix_len]
    b = right[prefix_len : len(right) - suffix_len]
    if len(a) <= 1 or not b:
        matches = [i for i, item in enumerate(a) if item in b]
    else:
        mid = len(a) // 2
        lengths = _lcs_lengths(a[:mid], b) + _lcs_lengths(a[mid:][::-1], b[::-1])[::-1]
        split = int(lengths.argmax())
        matches = _align(a[:mid], b[:split]) + [
            mid + i for i in _align(a[mid:], b[split:])
        ]
    return [
        *range(prefix_len),
        *(prefix_len + i for i in matches),
        *range(len(left) - suffix_len, len(left)),
    ]


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    items = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for item in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (items == item)), out=row[1:]
        )
    return row


def _hash_lines(page: Page) -> list[int]:
    """Return the headline hash (0 if there is no headline), followed by each line's hash."""
    return [zlib.crc32(text.encode()) for text in (page.headline, *page.lines)]


def _build_outline(page: Page) -> bytes | None:
    return np.array(_hash_lines(page), "<u4").tobytes() if page.lines else None


def _pack(page: Page) -> bytes:
    return zstandard.compress(json.dumps(page, ensure_ascii=False).encode())


def _deserialize_page(packed: bytes) -> Page:
    return Page(*json.loads(zstandard.decompress(packed)))


def _pair_nearest_pages(
    outlines: DataFrame,
    n_partners: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """For each host and path, return the outlines of the nearest other paths on that host.

    Paths with the longest common prefix are adjacent in sort order, so only nearby ranks are checked.
    """
    deduplicated = (
        outlines.filter((col("host") != "") & col("outline").isNotNull())
        .groupBy("host", "path")
        .agg(F.min("outline").alias("outline"))
    )
    ranked = with_global_rank(deduplicated, materialize_temp, "host", "path")
    rank_offsets = explode(sequence(lit(-n_partners), lit(n_partners))).alias("step")
    candidate_struct = struct(F.abs("step").alias("distance"), "path", "outline")
    neighbourhoods = (
        ranked.select("*", rank_offsets)
        .groupBy("host", (col("rank") + col("step")).alias("centre"))
        .agg(sort_array(collect_list(candidate_struct)).alias("around"))
        .filter(col("around")[0].distance == 0)
        .withColumn("path", col("around")[0].path)
    )

    def select_partners(paths: pa.Array, candidate_lists: pa.Array) -> tuple:
        partners = []
        for path, (_, *candidates) in zip(values(paths), candidate_lists.to_pylist()):
            candidates.sort(
                key=lambda candidate: -len(commonprefix([path, candidate["path"]]))
            )
            partners.append(
                [candidate["outline"] for candidate in candidates[:n_partners]]
            )
        return (partners,)

    paired = with_arrow_columns(
        neighbourhoods,
        select_partners,
        "partners array<binary>",
        col("path"),
        col("around"),
    )
    return paired.select("host", "path", "partners")


def _remove_template_lines(page: Page, outlines: list[bytes]) -> tuple[str, int]:
    """Return the page's main text and the number of template lines detected from its partners."""
    headline, *hashes = _hash_lines(page)
    sizes = [
        len(line) * (kind != FURNITURE) for line, kind in zip(page.lines, page.kinds)
    ]
    votes, n_partners = [0] * len(hashes), 0
    for outline in set(outlines):
        other_headline, *other_hashes = np.frombuffer(outline, "<u4").tolist()
        shared_indices = longest_common_subsequence(hashes, other_hashes)
        overlap = sum(sizes[i] for i in shared_indices) / max(sum(sizes), 1)
        is_duplicate = overlap == 1 or (
            overlap > 0.5 and headline != 0 and headline == other_headline
        )
        if not is_duplicate:
            n_partners += 1
            for i in shared_indices:
                votes[i] += 1
    min_votes = n_partners // 2 + 1
    min_prose_votes = max(n_partners, PARTNERS_AGAINST_PROSE)
    template_mask = [
        count >= (min_prose_votes if kind == ARTICLE_PROSE else min_votes)
        for count, kind in zip(votes, page.kinds)
    ]
    content_lines = (
        line
        for line, size, is_template in zip(page.lines, sizes, template_mask)
        if size and not is_template
    )
    return "\n\n".join(content_lines), sum(template_mask)
