"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderation labels are far more reliable for toxic texts than for clean ones. The classifier is
therefore trained without negative labels: it minimises the non-negative PU risk of Kiryo, Niu,
du Plessis and Sugiyama (2017), which estimates the loss on clean text as the loss on unlabelled
text minus the expected contribution of the toxic texts in it.

Its features are lexical *cues*: words and word prefixes that are much more common in toxic texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    log,
    struct,
    try_divide,
    xxhash64,
)

from studymirror.llm.batches import (
    with_arrow_columns,
    column,
    slice_batches,
    text_of,
    values,
)
from studymirror.llm.words import Words, shingle_hashes, split_terms, split_words
from studymirror.runtime import repartition_small_input, task_count
from studymirror.sources.scratch import workspace

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Texts with the same MinHash over shingles of this many words form a near-duplicate family.
FAMILY_SHINGLE_WIDTH = 8
MIN_CUE_TEXTS = 3
# Significance threshold for a cue's excess in toxic texts, as a negative log probability.
MIN_CUE_EVIDENCE = 7.0
# Minimum estimated fraction of a cue's occurrences that are in toxic texts.
MIN_CUE_PRECISION = 0.5
# Used when the labels contain no clean text from which to estimate the class prior.
FALLBACK_PRIOR = 0.1
# A cue's density is its count per this many words, smoothed by adding as many to the text length.
DENSITY_WORDS = 100
MAX_DENSITY = 2
# Value of a cue's presence feature, on the density scale. Long texts contain cues by chance.
PRESENCE_VALUE = 0.3
TRAINING_STEPS = 400
LEARNING_RATE = 0.1
L2_PENALTY = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model with two weights per cue: one for presence and one for density."""

    cues: list[str]
    weights: np.ndarray
    bias: float


class SparseFeatures(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with one row per text."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    entries: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.entries * weights[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray, n_columns: int) -> np.ndarray:
        return np.bincount(self.columns, self.entries * vector[self.rows], n_columns)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    class_prior: float | None = None,
    max_positives: int = 5_000,
    max_unlabelled: int = 30_000,
) -> ToxicityModel:
    """Fit on at most ``max_positives`` texts labelled 1 and ``max_unlabelled`` of all texts.

    Both samples are selected by hash and keep one text per near-duplicate family, so a heavily
    duplicated text counts once. ``class_prior`` is the fraction of toxic texts in ``docs``; it
    defaults to their fraction among the labelled families, which is the only use of 0 labels. Null
    labels and labels for unknown ids are ignored, and an id with conflicting labels is treated as
    toxic. Without a toxic example the model scores every text near 0.
    """
    if class_prior is not None and not 0 < class_prior < 1:
        raise ValueError("class_prior must lie between 0 and 1")
    spark = docs.sparkSession
    texts = docs.select(column(id_col).alias("id"), text_of(text_col).alias("text"))
    texts = texts.withColumn("ticket", xxhash64("text"))
    doc_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("toxic")
    )
    with workspace(spark) as materialize:
        members = materialize(
            with_arrow_columns(
                repartition_small_input(texts),
                _compute_family_hash,
                "family long",
                col("text"),
            ).drop("text")
        )
        labelled = materialize(members.join(doc_labels.dropna(), "id"))
        prior = class_prior or _estimate_class_prior(labelled)
        sampled_members = _sample_members(
            labelled.filter("toxic = 1"), max_positives, True
        ).union(_sample_members(members, max_unlabelled, False))
        sample = texts.select(struct("ticket", "id").alias("member"), "text")
        sample = materialize(
            sample.join(broadcast(sampled_members), "member").distinct()
        )
        sample_sizes = dict(sample.groupBy("positive").count().collect())
        if len(sample_sizes) < 2:
            return ToxicityModel([], np.zeros(0), -20.0)
        sample = sample.repartition(task_count(spark))
        cues = _select_cues(sample, sample_sizes[True], sample_sizes[False], prior)
        return _minimise_risk(cues, *_collect_features(sample, cues), prior)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    threshold: float = 0.3,
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    A null or empty text has no cues and gets the model's lowest score.
    """

    def score_batch(texts: pa.Array) -> tuple:
        scores = _sigmoid(
            _extract_features(texts, model.cues).times(model.weights) + model.bias
        )
        return scores, (scores >= threshold).astype(np.int32)

    return with_arrow_columns(
        repartition_small_input(docs),
        score_batch,
        "score double, predicted int",
        text_of(text_col),
    )


def risk_gradient(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative logistic PU risk with respect to the margins.

    The estimated loss on clean text can only become negative through overfitting. In that case its
    negated gradient is returned, so that a descent step increases it again.
    """
    toxic_weights = np.where(is_positive, prior / is_positive.sum(), 0)
    clean_weights = np.where(is_positive, -toxic_weights, 1 / (~is_positive).sum())
    clean_gradient = clean_weights * _sigmoid(margins)
    if clean_weights @ np.logaddexp(0, margins) < 0:
        return -clean_gradient
    return clean_gradient - toxic_weights * _sigmoid(-margins)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _compute_family_hash(texts: pa.Array) -> tuple:
    shingles = shingle_hashes(split_words(texts), FAMILY_SHINGLE_WIDTH)
    return ([hashes.view(np.int64).min() if len(hashes) else 0 for hashes in shingles],)


def _estimate_class_prior(labelled: DataFrame) -> float:
    is_toxic = (col("toxic") == 1).cast("int")
    families = labelled.groupBy("family").agg(avg(is_toxic).alias("share"))
    (prior,) = families.agg(avg(col("share").cast("decimal(12,9)"))).first()
    return float(prior) if prior is not None and 0 < prior < 1 else FALLBACK_PRIOR


def _sample_members(members: DataFrame, max_rows: int, is_positive: bool) -> DataFrame:
    families = members.groupBy("family").agg(
        F.min(struct("ticket", "id")).alias("member")
    )
    sample = families.orderBy(xxhash64("family")).limit(max_rows)
    return sample.select("member", lit(is_positive).alias("positive"))


def _iter_cue_candidates(terms: Words) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield (vocabulary indices, candidate cues) for whole words, then for each prefix length."""
    lengths = pc.utf8_length(terms.vocabulary).to_numpy()
    yield np.arange(len(lengths)), terms.vocabulary
    for length in STEM_LENGTHS:
        word_ids = np.flatnonzero(lengths > length)
        yield word_ids, pc.utf8_replace_slice(
            terms.vocabulary.take(word_ids), length, 2**31, "-"
        )


def _density(counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.minimum(counts * DENSITY_WORDS / (lengths + DENSITY_WORDS), MAX_DENSITY)


def _count_cue_candidates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each candidate cue's document frequency and total density in both samples.

    Densities are in integer thousandths so that their sums are exact.
    """
    for batch in slice_batches(batches):
        terms = split_terms(batch["text"])
        is_positive = np.array(values(batch["positive"]))
        for word_ids, candidates in _iter_cue_candidates(terms):
            candidates = candidates.dictionary_encode()
            word_to_candidate = np.full(len(terms.vocabulary), -1)
            word_to_candidate[word_ids] = candidates.indices.to_numpy()
            pair_keys = terms.owners() << 32 | word_to_candidate[terms.codes]
            pair_keys, counts = np.unique(pair_keys[pair_keys >= 0], return_counts=True)
            scaled_density = np.ceil(
                1000 * _density(counts, terms.counts()[pair_keys >> 32])
            )
            bins = (pair_keys & 0xFFFFFFFF) * 2 + is_positive[pair_keys >> 32]
            n_bins = 2 * len(candidates.dictionary)
            columns = {"cue": candidates.dictionary.cast(pa.string())}
            for name, weights in (("texts", None), ("mass", scaled_density)):
                sums = np.bincount(bins, weights, n_bins).astype(np.int64)
                columns |= {name: sums[::2], f"toxic_{name}": sums[1::2]}
            yield pa.record_batch(columns)


def _select_cues(
    sample: DataFrame, n_positives: int, n_unlabelled: int, prior: float
) -> list[str]:
    """Return the cues that meet the support, lift and significance thresholds.

    The size of the positive sample bounds the number of cues collected.
    """
    schema = "cue string, texts long, toxic_texts long, mass long, toxic_mass long"
    counts = sample.select("text", "positive").mapInArrow(_count_cue_candidates, schema)
    counts = counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    support = col("toxic_texts")
    toxic_density_sum = col("toxic_mass")
    # Add-one smoothing: count one extra unlabelled text that contains the cue.
    baseline_density = (col("mass") + try_divide(toxic_density_sum, support)) / (
        n_unlabelled + 1
    )
    lift = toxic_density_sum / n_positives / baseline_density
    evidence = support * (log(lift) - 1 + 1 / lift)
    selected = counts.filter(
        (support >= MIN_CUE_TEXTS)
        & (lift >= max(MIN_CUE_PRECISION / prior, 1))
        & (evidence >= MIN_CUE_EVIDENCE)
    )
    return [
        row.cue
        for row in selected.orderBy(evidence.desc(), "cue").select("cue").collect()
    ]


def _extract_features(texts: pa.Array, cues: list[str]) -> SparseFeatures:
    terms = split_terms(texts)
    word_to_cues = np.full((len(terms.vocabulary), 1 + len(STEM_LENGTHS)), -1)
    for i, (word_ids, candidates) in enumerate(_iter_cue_candidates(terms)):
        word_to_cues[word_ids, i] = pc.index_in(
            candidates, pa.array(cues, candidates.type)
        ).fill_null(-1)
    match_positions = np.flatnonzero((word_to_cues >= 0).any(axis=1)[terms.codes])
    text_indices = np.searchsorted(terms.offsets, match_positions, side="right") - 1
    pair_keys = (
        text_indices[:, None] << 32 | word_to_cues[terms.codes[match_positions]]
    ).ravel()
    pair_keys, counts = np.unique(pair_keys[pair_keys >= 0], return_counts=True)
    rows = pair_keys >> 32
    cue_ids = pair_keys & 0xFFFFFFFF
    density = _density(counts, terms.counts()[rows])
    return SparseFeatures(
        len(texts),
        np.repeat(rows, 2),
        np.column_stack([2 * cue_ids, 2 * cue_ids + 1]).ravel(),
        np.column_stack([np.full(len(rows), PRESENCE_VALUE), density]).ravel(),
    )


def _collect_features(
    sample: DataFrame, cues: list[str]
) -> tuple[SparseFeatures, np.ndarray]:
    def extract_batch_features(texts: pa.Array) -> tuple:
        features = _extract_features(texts, cues)
        row_offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        return tuple(
            pa.ListArray.from_arrays(row_offsets, array) for array in features[2:]
        )

    schema = "columns array<long>, entries array<double>"
    features_df = with_arrow_columns(
        sample, extract_batch_features, schema, col("text")
    )
    table = features_df.select(
        "member.ticket", "positive", "columns", "entries"
    ).toArrow()
    table = table.sort_by([("ticket", "ascending"), ("positive", "ascending")])
    flattened = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "entries")
    )
    rows = pc.list_parent_indices(table["columns"]).to_numpy()
    return SparseFeatures(len(table), rows, *flattened), table["positive"].to_numpy()


def _minimise_risk(
    cues: list[str], features: SparseFeatures, is_positive: np.ndarray, prior: float
) -> ToxicityModel:
    """Train with full-batch Adam. Cues only indicate toxicity, so weights are kept non-negative."""
    parameters = np.append(np.zeros(2 * len(cues)), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    l2_strength = L2_PENALTY / np.sqrt(is_positive.sum())
    for step in range(1, TRAINING_STEPS + 1):
        weights, bias = parameters[:-1], parameters[-1]
        margin_grad = risk_gradient(features.times(weights) + bias, is_positive, prior)
        weight_grad = (
            features.transposed_times(margin_grad, len(weights)) + l2_strength * weights
        )
        gradient = np.append(weight_grad, margin_grad.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9
        parameters -= (
            LEARNING_RATE
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (1 - 0.9**step)
            / scale
        )
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return ToxicityModel(cues, parameters[:-1], float(parameters[-1]))
