"""Exact token counts of every prefix of a text, computed by dynamic programming.

Slicing a text's token list does not give the token count of the truncated text: encoded on its own,
a prefix can merge differently, and a longer prefix can even have fewer tokens. However, dropping
the last token of an encoding gives the encoding of the remaining text, and a token sequence is a
valid encoding if and only if each adjacent pair re-encodes to itself. Each prefix therefore has
exactly one valid last token, and its count is one more than that of the prefix before that token.

The counts are stored with the document as a *prefix table*, which answers token budget and
truncation queries without the tokenizer.
"""

import re
from functools import cached_property
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, substring

from studymirror.llm.batches import with_arrow_columns, text_of, values
from studymirror.llm.tokenizer import (
    PLAIN_WORD_PATTERN,
    WordCache,
    WordTokenizer,
    pretokenize,
)
from studymirror.runtime import repartition_small_input

TABLE = "prefix_table"
MAX_CACHED_PAIRS = 500_000
# Contractions that form a single pre-token only when complete.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
# Whitespace as defined by the tokenizer's split pattern: Python's, excluding U+001C to U+001F.
WHITESPACE = re.compile(r"[^\S\x1c-\x1f]")


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``prefix_table`` using a byte-level BPE tokenizer.

    BOS and EOS tokens are not added, and a special token in the text counts as one token. A null
    text has no tokens. The table stores the compressed token count deltas, one per code point.
    """
    tokenizer = WordTokenizer(tokenizer_file)
    tokenizer.require_plain_bytes()
    get_deltas = WordCache(PrefixCounter(tokenizer).steps)

    def build_prefix_tables(texts: pa.Array) -> tuple:
        words = pretokenize(texts)
        delta_lists = words.expand(get_deltas(words.vocabulary))
        tables = np.split(
            delta_lists.values.to_numpy(), delta_lists.offsets.to_numpy()[1:-1]
        )
        compressor = zstandard.ZstdCompressor(level=1)
        compressed = [compressor.compress(deltas.tobytes()) for deltas in tables]
        return pc.binary_length(texts), [deltas.sum() for deltas in tables], compressed

    schema = f"n_bytes long, n_tokens long, {TABLE} binary"
    return with_arrow_columns(
        repartition_small_input(docs), build_prefix_tables, schema, text_of(text_col)
    )


def prefix_counts(table: bytes) -> np.ndarray:
    """Decode a prefix table: element ``n`` is the token count of the first ``n`` code points."""
    deltas = np.frombuffer(zstandard.decompress(table), "<i2")
    return np.cumulative_sum(deltas, dtype=np.int32, include_initial=True)


def count_prefix_tokens(counted_docs: DataFrame, n_chars: Column | int) -> DataFrame:
    """Add ``prefix_tokens``: the token count of each text's first ``n_chars`` code points.

    A length that is null or exceeds the text selects the whole text. A negative length counts as 0.
    """

    def lookup_counts(tables: pa.Array, lengths: pa.Array) -> tuple:
        doc_counts = map(prefix_counts, values(tables))
        return (
            [
                counts[min(length, len(counts) - 1)]
                for counts, length in zip(doc_counts, values(lengths))
            ],
        )

    return with_arrow_columns(
        counted_docs,
        lookup_counts,
        "prefix_tokens long",
        col(TABLE),
        _normalize_limit(n_chars),
    )


def fit_token_budget(counted_docs: DataFrame, budget: Column | int) -> DataFrame:
    """Add ``fitting_chars`` and ``fitting_tokens`` for the longest prefix within ``budget`` tokens.

    A null budget means no limit, and a negative one allows only the empty prefix.
    """

    def find_longest_prefixes(tables: pa.Array, budgets: pa.Array) -> tuple:
        lengths, token_counts = [], []
        for counts, max_tokens in zip(
            map(prefix_counts, values(tables)), values(budgets)
        ):
            lengths.append(np.flatnonzero(counts <= max_tokens)[-1])
            token_counts.append(counts[lengths[-1]])
        return lengths, token_counts

    schema = "fitting_chars long, fitting_tokens long"
    return with_arrow_columns(
        counted_docs,
        find_longest_prefixes,
        schema,
        col(TABLE),
        _normalize_limit(budget),
    )


def truncate(
    counted_docs: DataFrame, budget: Column | int, text_col: str = "text"
) -> DataFrame:
    """Apply ``fit_token_budget`` and add the resulting prefix as ``truncated``."""
    prefix = substring(text_of(text_col), 1, col("fitting_chars").cast("int"))
    return fit_token_budget(counted_docs, budget).withColumn("truncated", prefix)


class PrefixCounter:
    """Computes prefix token counts for the words from ``pretokenize`` by dynamic programming."""

    def __init__(self, tokenizer: WordTokenizer) -> None:
        self._tokenizer = tokenizer
        self._pairs: dict[int, bool] = {}

    def steps(self, words: pa.Array) -> pa.ListArray:
        """Return the token count delta at each code point of each word."""
        translation = self._tokenizer.plain_spelling
        plain_mask = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        delta_lists = [
            (
                self._unit_steps(word.translate(translation))
                if is_plain
                else self._word_steps(word)
            )
            for word, is_plain in zip(values(words), values(plain_mask))
        ]
        return pa.array(delta_lists, pa.list_(pa.int16()))

    def _unit_steps(self, pretoken: str) -> list[int]:
        return self._per_code_point(pretoken, self._unit_counts(pretoken))

    def _word_steps(self, word: str) -> list[int]:
        """Compute a word's deltas, treating an incomplete special token as ordinary text."""
        deltas, start = [], 0
        for match in self._special_tokens.finditer(word):
            segment_deltas = self._ordinary_steps(word[start : match.end()])
            segment_deltas[-1] = 1 - sum(segment_deltas[match.start() - start : -1])
            deltas += segment_deltas
            start = match.end()
        return deltas + self._ordinary_steps(word[start:])

    def _ordinary_steps(self, text: str) -> list[int]:
        """Compute deltas per pre-token, fixing the two cases where a prefix splits differently."""
        pretokens = self._tokenizer.library.pre_tokenizer.pre_tokenize_str(text)
        deltas: list[int] = []
        for pretoken, _ in pretokens:
            pretoken_deltas = self._unit_steps(pretoken)
            deltas += (
                [1, 1, sum(pretoken_deltas) - 2]
                if pretoken in LONG_CONTRACTIONS
                else pretoken_deltas
            )
        for pretoken, (_, end) in pretokens[:-1]:
            if WHITESPACE.match(text, end - 1) and WHITESPACE.match(text, end):
                # The last character of a whitespace run is split off only when text follows.
                merged_delta = self._unit_steps(
                    pretoken + self._tokenizer.units(text[end])[0]
                )[-1]
                deltas[end + 1] += deltas[end] - merged_delta
                deltas[end] = merged_delta
        return deltas

    def _unit_counts(self, pretoken: str) -> list[int]:
        """Return the token count of each prefix of a pre-token, given as one character per byte."""
        get_token_id = self._ids.get
        pair_cache = self._pairs
        max_token_length = self._longest
        counts, last_token_ids, start = [0], [-1], 0
        for end in range(1, len(pretoken) + 1):
            # Extending the last token usually works. Otherwise try the shortest suffixes first.
            fallback_start = end
            while True:
                token_id = get_token_id(pretoken[start:end])
                if token_id is not None:
                    is_valid = pair_cache.get(last_token_ids[start] << 32 | token_id)
                    if is_valid or (
                        is_valid is None and self._fits(last_token_ids[start], token_id)
                    ):
                        break
                start = fallback_start = fallback_start - 1
                if start < 0 or end - start > max_token_length:
                    raise ValueError(
                        "The tokenizer's merges are not those of plain BPE"
                    )
            counts.append(counts[start] + 1)
            last_token_ids.append(token_id)
        return counts

    def _fits(self, prev_id: int, token_id: int) -> bool:
        """Check whether a token pair, or a pre-token's first token, re-encodes to itself."""
        library = self._tokenizer.library
        ids = [token_id] if prev_id < 0 else [prev_id, token_id]
        merged = library.model.tokenize("".join(map(library.id_to_token, ids)))
        if len(self._pairs) >= MAX_CACHED_PAIRS:
            self._pairs.clear()
        is_valid = self._pairs[prev_id << 32 | token_id] = [
            token.id for token in merged
        ] == ids
        return is_valid

    def _per_code_point(self, pretoken: str, counts: list[int]) -> list[int]:
        continuation_bytes = self._inner_bytes
        if not continuation_bytes.isdisjoint(pretoken):
            counts = [
                n for n, byte in zip(counts, pretoken) if byte not in continuation_bytes
            ] + counts[-1:]
        return list(map(sub, counts[1:], counts))

    @cached_property
    def _ids(self) -> dict[str, int]:
        return self._tokenizer.library.get_vocab(with_added_tokens=False)

    @cached_property
    def _longest(self) -> int:
        return max(map(len, self._ids))

    @cached_property
    def _inner_bytes(self) -> frozenset[str]:
        """The vocabulary characters that represent UTF-8 continuation bytes."""
        return frozenset(
            self._tokenizer.units(chr(byte))[0][1] for byte in range(0x80, 0xC0)
        )

    @cached_property
    def _special_tokens(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, self._tokenizer.added_tokens)) or "(?!)"
        )


def _normalize_limit(value: Column | int) -> Column:
    return greatest(coalesce(lit(value).cast("long"), lit(2**62)), lit(0))
