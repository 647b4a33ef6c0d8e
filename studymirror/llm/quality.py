"""Quality filtering based on repetition counts and distance from per-language profiles.

A language profile holds a histogram of character classes and one of the most frequent words.
All-caps text, symbol-heavy text and keyword lists have a high Jensen-Shannon distance from every
profile, so no separate rule is needed for each kind of low-quality text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number

from studymirror.llm.batches import (
    with_arrow_columns,
    column,
    slice_batches,
    text_of,
    values,
)
from studymirror.llm.characters import N_CLASSES, character_classes, to_code_points
from studymirror.llm.language import UNDETERMINED
from studymirror.llm.words import (
    Words,
    get_bytes_and_offsets,
    shingle_hashes,
    split_terms,
    split_words,
)
from studymirror.runtime import repartition_small_input

SYMBOLS = b"#*$%&|<>"
WHITESPACE = " \t\n\v\f\r"
REPEAT_WINDOW = 5
BASE_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Text quality thresholds. Distances use base-2 logarithms, so they range from 0 to 1.

    Short texts deviate from a profile due to sampling noise. Each distance check is skipped below
    its minimum length; otherwise its threshold is relaxed by ``chance_factor`` times the divergence
    expected from sampling noise.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_class_distance: float = 0.22
    max_word_distance: float = 0.2
    min_chars_for_classes: int = 50
    min_terms_for_words: int = 30
    chance_factor: float = 1.25

    def base_failed(
        self, n_words: np.ndarray, n_repeat_words: np.ndarray
    ) -> np.ndarray:
        """Return a mask of texts that are too short or too repetitive, regardless of language."""
        too_repetitive = 100 * n_repeat_words > self.max_repeat_percent * n_words
        return (n_words < self.min_words) | too_repetitive

    def widened(
        self, threshold: float, n_bins: int, sample_sizes: np.ndarray
    ) -> np.ndarray:
        """Return the distance threshold adjusted for sampling noise at each sample size."""
        expected_divergence = (n_bins - 1) / (
            8 * np.log(2) * np.maximum(sample_sizes, 1)
        )
        return np.sqrt(threshold**2 + self.chance_factor * expected_divergence)


@dataclass(frozen=True)
class LanguageProfile:
    """Reference histograms for a language. The last ``word_counts`` bin counts all other words."""

    lang: str
    class_counts: np.ndarray
    common_words: list[str]
    word_counts: np.ndarray


def fit_language_profiles(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    rules: QualityRules = QualityRules(),
    n_common_words: int = 20,
) -> list[LanguageProfile]:
    """Fit one profile per language from all texts that pass the base rules.

    Rows with a null language are grouped under ``und``. Word frequency ties are broken
    lexicographically.
    """
    classes = character_classes()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            batch = batch.filter(
                ~rules.base_failed(words.counts(), _count_repeated_words(words))
            )
            for lang_code in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang_code))
                yield from _build_count_batches(lang_code, texts, classes)

    language = coalesce(column(lang).cast("string"), lit(UNDETERMINED))
    frequency_window = Window.partitionBy("lang", "kind").orderBy(desc("n"), "item")
    rows = (
        repartition_small_input(
            docs.select(text_of(text).alias("text"), language.alias("lang"))
        )
        .mapInArrow(count_partition, "lang string, kind string, item string, n long")
        .groupBy("lang", "kind", "item")
        .agg(F.sum("n").alias("n"))
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= max(n_common_words, N_CLASSES))
        .collect()
    )
    counts_by_lang: dict = {}
    for row in sorted(rows, key=lambda row: (row.lang, row.place)):
        counts_by_lang.setdefault(row.lang, {"word": {}}).setdefault(row.kind, {})[
            row.item
        ] = row.n
    return [
        _build_language_profile(lang_code, counts, n_common_words)
        for lang_code, counts in counts_by_lang.items()
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    text: str = "text",
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics, profile distances and a ``kept`` flag to each document.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and ``SYMBOLS``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    - ``base_failed``: too short or too repetitive, which includes null or empty text.
    - ``reference_lang``, ``class_distance``, ``word_distance``: the profile with the smallest sum of
      both distances (the first on a tie), so a wrong or missing language label is not penalized.

    If ``profiles`` is empty, the last three are null and only the base rules apply.
    """
    classes = character_classes()

    def evaluate_batch(texts: pa.Array) -> tuple:
        base_counts = _compute_base_counts(texts)
        failed = rules.base_failed(base_counts[0], base_counts[-1])
        if not profiles:
            return *base_counts, failed, ~failed, *[[None] * len(texts)] * 3
        matches_profile, *nearest = _compare(texts, profiles, rules, classes)
        return *base_counts, failed, ~failed & matches_profile, *nearest

    schema = (
        f"{BASE_SCHEMA}, base_failed boolean, kept boolean, "
        "reference_lang string, class_distance double, word_distance double"
    )
    return with_arrow_columns(
        repartition_small_input(docs), evaluate_batch, schema, text_of(text)
    )


def jensen_shannon_distance(
    histograms: np.ndarray, reference: np.ndarray
) -> np.ndarray:
    """Return each histogram row's distance from the ``reference`` counts, or 1 for all-zero rows."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    totals = histograms.sum(axis=1, keepdims=True)
    p = histograms / np.maximum(totals, 1)
    q = reference / max(reference.sum(), 1)
    divergence = entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2
    return np.where(totals[:, 0] > 0, np.sqrt(divergence.clip(0, 1)), 1.0)


def _compute_base_counts(texts: pa.Array) -> tuple:
    words = split_words(texts)
    data, starts = get_bytes_and_offsets(texts)
    encoded = (data[start:end] for start, end in pairwise(starts.tolist()))
    n_symbols = [len(text) - len(text.translate(None, SYMBOLS)) for text in encoded]
    word_chars = words.totals(pc.utf8_length(words.vocabulary).to_numpy())
    n_dup_lines = list(map(_count_repeated_lines, values(texts)))
    return (
        words.counts(),
        word_chars,
        n_symbols,
        n_dup_lines,
        _count_repeated_words(words),
    )


def _count_repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    counts = np.zeros(len(words.offsets) - 1, np.int64)
    for row, shingles in enumerate(shingle_hashes(words, REPEAT_WINDOW)):
        sorted_shingles = np.sort(shingles)
        duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
        if len(duplicates):
            candidates = duplicates.take(
                np.searchsorted(duplicates, shingles), mode="clip"
            )
            gaps = np.diff(np.flatnonzero(candidates == shingles))
            counts[row] = np.minimum(gaps, REPEAT_WINDOW).sum() + REPEAT_WINDOW
    return counts


def _class_histograms(texts: pa.Array, classes: np.ndarray) -> np.ndarray:
    classes_by_text = (classes.take(to_code_points(text)) for text in values(texts))
    return np.stack(
        [np.bincount(class_ids, minlength=N_CLASSES) for class_ids in classes_by_text]
    )


def _build_count_batches(
    lang: pa.Scalar, texts: pa.Array, classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    terms = split_terms(texts)
    counts_by_kind = {
        "class": (np.arange(N_CLASSES), _class_histograms(texts, classes).sum(axis=0)),
        "word": (
            terms.vocabulary,
            np.bincount(terms.codes, minlength=len(terms.vocabulary)),
        ),
        "total": (["words"], [len(terms.codes)]),
    }
    for kind, (items, counts) in counts_by_kind.items():
        labels = [pa.repeat(label, len(items)) for label in (lang, kind)]
        columns = [
            *labels,
            pa.array(items).cast(pa.string()),
            pa.array(counts, pa.int64()),
        ]
        yield pa.record_batch(columns, names=["lang", "kind", "item", "n"])


def _build_language_profile(
    lang: str, counts_by_kind: dict, n_common_words: int
) -> LanguageProfile:
    words = list(counts_by_kind["word"])[:n_common_words]
    counts = [counts_by_kind["word"][word] for word in words]
    class_counts = np.array(
        [counts_by_kind["class"][str(class_id)] for class_id in range(N_CLASSES)]
    )
    n_other_words = counts_by_kind["total"]["words"] - sum(counts)
    return LanguageProfile(
        lang, class_counts, words, np.array([*counts, n_other_words])
    )


def _word_distances(terms: Words, profiles: list[LanguageProfile]) -> np.ndarray:
    """Return word histogram distances, with one row per text and one column per profile."""
    common_words = sorted(
        {word for profile in profiles for word in profile.common_words}
    )
    bin_ids = pc.index_in(
        terms.vocabulary, pa.array(common_words, terms.vocabulary.type)
    )
    bin_ids = bin_ids.fill_null(len(common_words)).to_numpy()[terms.codes]
    lengths = terms.counts()
    n_bins = len(common_words) + 1
    counts = np.bincount(
        terms.owners() * n_bins + bin_ids, minlength=len(lengths) * n_bins
    )
    counts = counts.reshape(-1, n_bins)
    word_to_bin = {word: i for i, word in enumerate(common_words)}
    distances = []
    for profile in profiles:
        common_counts = counts[:, [word_to_bin[word] for word in profile.common_words]]
        histograms = np.column_stack(
            [common_counts, lengths - common_counts.sum(axis=1)]
        )
        distances.append(jensen_shannon_distance(histograms, profile.word_counts))
    return np.column_stack(distances)


def _compare(
    texts: pa.Array,
    profiles: list[LanguageProfile],
    rules: QualityRules,
    classes: np.ndarray,
) -> tuple:
    """Return (within thresholds, language, class distance, word distance) for each nearest profile."""
    histograms = _class_histograms(texts, classes)
    terms = split_terms(texts)
    class_dists = np.column_stack(
        [jensen_shannon_distance(histograms, p.class_counts) for p in profiles]
    )
    word_dists = _word_distances(terms, profiles)
    nearest = (class_dists + word_dists).argmin(axis=1)
    class_dists, word_dists = (
        dists[np.arange(len(texts)), nearest] for dists in (class_dists, word_dists)
    )

    n_chars = histograms.sum(axis=1)
    n_terms = terms.counts()
    n_word_bins = max(len(profile.word_counts) for profile in profiles)
    is_class_outlier = class_dists > rules.widened(
        rules.max_class_distance, N_CLASSES, n_chars
    )
    is_word_outlier = word_dists > rules.widened(
        rules.max_word_distance, n_word_bins, n_terms
    )
    is_outlier = is_class_outlier & (n_chars >= rules.min_chars_for_classes)
    is_outlier |= is_word_outlier & (n_terms >= rules.min_terms_for_words)
    return ~is_outlier, [profiles[i].lang for i in nearest], class_dists, word_dists
