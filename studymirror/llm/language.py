"""Language identification using error-correcting output codes.

Each language has a codeword, and each codeword bit has a linear classifier over hashed character
n-grams. A text is assigned the language whose codeword is nearest to the predicted bits under
loss-weighted decoding (Escalera, Pujol and Radeva, 2008), which tolerates some misclassified bits.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, pmod, xxhash64

from studymirror.llm.batches import (
    with_arrow_columns,
    column,
    sum_count_vectors,
    text_of,
    values,
)
from studymirror.llm.characters import MARK, UPPER, character_classes, to_code_points
from studymirror.runtime import repartition_small_input

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
CELL_BITS = 17
# Fraction of a language's probability mass spread uniformly over all n-grams, seen or unseen.
SMOOTHING = 0.05
# Pseudocount added to a text's n-gram count when averaging, so short texts get small margins.
NEUTRAL_NGRAMS = 24
NGRAMS_PER_STEP = 65_536
L2_PENALTY = 1e-4
# Up to this many languages, use an exhaustive code with one bit per binary split of the languages.
MAX_EXHAUSTIVE_LANGUAGES = 5


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``codewords`` (values -1 and 1) and ``reliability`` have shape (languages, bits).
    ``weights`` has shape (n-gram hash buckets, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each text's per-bit margins to per-language probabilities."""
        weights = self.reliability / self.reliability.sum(axis=1, keepdims=True).clip(
            1e-12
        )
        losses = np.logaddexp(0, -margins) @ (weights * (self.codewords > 0)).T
        losses += np.logaddexp(0, margins) @ (weights * (self.codewords < 0)).T
        # Two codewords differ in about half of their bits.
        odds = np.exp(-2 * (losses - losses.min(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Build the code matrix: an exhaustive code for a few languages, otherwise a Hadamard code."""
    labels = np.arange(n_languages)
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        labels = (1 << labels) >> 1
    bits = np.arange(1, 1 << int(labels.max(initial=0)).bit_length())
    return 1.0 - 2.0 * (np.bitwise_count(labels[:, None] & bits) % 2)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    rows_per_language: int = 1000,
) -> LanguageModel:
    """Fit a model on the rows that have a language label and at least one letter.

    N-grams are counted per language over all rows. Each bit's classifier is a linear combination of
    the languages' log frequencies, fitted by logistic regression on a hash-based sample of at most
    ``rows_per_language`` distinct texts per language. Model size grows with the number of languages.
    """
    labelled = docs.select(
        text_of(text).alias("text"), column(lang).cast("string").alias("lang")
    )
    labelled = repartition_small_input(labelled.filter(col("lang").isNotNull()))
    counts = _count_ngrams(labelled)
    languages = sorted(counts)
    codebook = codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, codebook, np.zeros((1 << CELL_BITS, 0), np.float32), codebook
        )

    frequencies = np.stack(
        [counts[name] / counts[name].sum() for name in languages], axis=1
    )
    basis = np.log((1 - SMOOTHING) * frequencies + SMOOTHING / len(frequencies))
    basis = (basis - basis.mean(axis=1, keepdims=True)).astype(np.float32)
    sample_languages, features = _sample_features(labelled, basis, rows_per_language)
    labels = np.searchsorted(languages, sample_languages)
    sample_weights = 1 / (len(languages) * np.bincount(labels)[labels])
    coefs = np.stack(
        [
            _fit_logistic_regression(features, bit[labels], sample_weights)
            for bit in codebook.T
        ],
        axis=1,
    )
    is_correct = np.sign(features @ coefs) == codebook[labels]
    reliability = np.stack(
        [is_correct[labels == i].mean(axis=0) for i in range(len(languages))]
    )
    return LanguageModel(
        languages, codebook, (basis @ coefs).astype(np.float32), reliability.clip(0.01)
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    min_score_gap: float = 0.2,
) -> DataFrame:
    """Add the predicted language ``lang_pred``, its probability ``score`` and an ``ambiguous`` flag.

    A text is ambiguous if its top two scores differ by less than ``min_score_gap``. Ties go to the
    language whose name sorts first. If a text is null or has no letters, or the model has no
    languages, the prediction is ``und`` with score 0 and is flagged as ambiguous.
    """
    char_classes = character_classes()

    def predict(texts: pa.Array) -> tuple:
        if not model.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        margins, has_letters = _mean_weights(texts, model.weights, char_classes)
        probs = model.decode(margins).round(9) * has_letters[:, None]
        ranked = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
        predictions = np.where(
            has_letters, np.array(model.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        return (
            predictions,
            ranked[:, -1],
            ~has_letters | (ranked[:, -1] - ranked[:, -2] < min_score_gap),
        )

    schema = "lang_pred string, score double, ambiguous boolean"
    return with_arrow_columns(
        repartition_small_input(docs), predict, schema, text_of(text)
    )


def _hash_ngrams(text: str, char_classes: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a text's n-gram hash buckets in chunks, treating each run of non-letters as one space."""
    code_points = to_code_points(f" {text.lower()} ")
    class_ids = char_classes.take(code_points)
    if class_ids.min() > UPPER:
        return
    keep_mask = class_ids <= MARK
    code_points = code_points * keep_mask
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    code_points = code_points[keep_mask] + 1
    for start in range(0, len(code_points), NGRAMS_PER_STEP):
        chunk = code_points[start : start + NGRAMS_PER_STEP + MAX_NGRAM_LENGTH - 1]
        hashes = [chunk * 0x9E3779B1]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + chunk[offset:]) * 0x9E3779B1)
        yield np.concatenate([ngrams[:NGRAMS_PER_STEP] for ngrams in hashes]) >> (
            32 - CELL_BITS
        )


def _mean_weights(
    texts: pa.Array, weights: np.ndarray, char_classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's smoothed mean of ``weights`` over its n-grams and whether it has letters."""
    sums = np.zeros((len(texts), weights.shape[1]))
    ngram_counts = np.zeros(len(texts))
    for row, text in enumerate(values(texts)):
        for buckets in _hash_ngrams(text, char_classes):
            sums[row] += np.ones(len(buckets), np.float32) @ weights.take(
                buckets, axis=0
            )
            ngram_counts[row] += len(buckets)
    return sums / (ngram_counts + NEUTRAL_NGRAMS)[:, None], ngram_counts > 0


def _count_ngrams(labelled: DataFrame) -> dict[str, np.ndarray]:
    char_classes = character_classes()

    def count_by_language(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        counts = defaultdict(lambda: np.zeros(1 << CELL_BITS, np.int64))
        for batch in batches:
            for text, lang in zip(values(batch["text"]), values(batch["lang"])):
                for buckets in _hash_ngrams(text, char_classes):
                    np.add.at(counts[lang], buckets, 1)
        return counts

    return sum_count_vectors(labelled, count_by_language)


def _sample_features(
    labelled: DataFrame, basis: np.ndarray, rows_per_language: int
) -> tuple[list[str], np.ndarray]:
    """Sample texts by hash and return their labels and mean log frequency under each language."""
    char_classes = character_classes()

    def extract_features(texts: pa.Array) -> tuple:
        features, has_letters = _mean_weights(texts, basis, char_classes)
        return [row.tobytes() for row in features], has_letters

    schema = "features binary, lettered boolean"
    featurized = with_arrow_columns(
        labelled, extract_features, schema, col("text")
    ).filter("lettered")
    sample = (
        featurized.select("lang", xxhash64("text").alias("ticket"), "features")
        .groupBy("lang", pmod("ticket", lit(rows_per_language)))
        .agg(min_by("features", "ticket").alias("features"))
    )
    rows = sorted(sample.collect())
    return [row.lang for row in rows], np.stack(
        [np.frombuffer(row.features) for row in rows]
    )


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression with no intercept, using Newton's method."""
    signed_features = features * targets[:, None]
    coefs = np.zeros(features.shape[1])
    for _ in range(25):
        error_prob = np.exp(-np.logaddexp(0, signed_features @ coefs))
        gradient = L2_PENALTY * coefs - signed_features.T @ (
            sample_weights * error_prob
        )
        hessian = (
            signed_features.T * (sample_weights * error_prob * (1 - error_prob))
        ) @ signed_features
        coefs -= np.linalg.solve(hessian + L2_PENALTY * np.eye(len(coefs)), gradient)
    return coefs
