"""Suggest a condition branch for studies the registry has not indexed, based on their core text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

from studymirror.functions.documents import codes
from studymirror.functions.json_values import PARSED_COLUMN, text_at
from studymirror.layout import CONDITION_BRANCHES_PATH
from studymirror.operators.documents import parse_per_study
from studymirror.operators.skew import with_shuffle_hint, with_group_aggregates
from studymirror.schema import DOCUMENT, KEY
from studymirror.sources.scratch import materialize
from studymirror.sources.versioned import NO_COMMIT, VersionedFolder

SUGGESTION = "suggested_branch"
ROOT_BRANCH = "All"
CONDITIONS_PATH = "protocolSection.conditionsModule.conditions"
PROSE_PATHS = (
    "protocolSection.identificationModule.briefTitle",
    "protocolSection.descriptionModule.briefSummary",
    "protocolSection.conditionsModule.keywords",
)

# This token is added to every study, so its model rows hold each branch's baseline score.
PRIOR_TOKEN = ""
SMOOTHING = 0.01
MODEL_SCHEMA = "word string, branch string, bonus bigint, per_word bigint"


def build_branch_examples(snapshot: DataFrame) -> DataFrame:
    """Extract each study's core ``words`` and known ``branches``.

    Indexed studies whose id ends in 0 or 1 are ``held_out`` from training for evaluation.
    """
    # Prefix condition words so they count separately from the same words in the free text.
    conditions = transform(_words(CONDITIONS_PATH), lambda word: concat(lit("#"), word))
    branches = array_remove(codes(PARSED_COLUMN, CONDITION_BRANCHES_PATH), ROOT_BRANCH)
    words = array_distinct(
        concat(array(lit(PRIOR_TOKEN)), conditions, _words(*PROSE_PATHS))
    )
    studies = parse_per_study(snapshot, DOCUMENT, words=words, branches=branches)
    return studies.withColumn(
        "held_out", (size("branches") > 0) & col(KEY).rlike(r"[01]\z")
    )


def train_branch_model(examples: DataFrame) -> DataFrame:
    """Train a Naive Bayes model, returned as a table with one row per observed word-branch pair.

    A branch scores ``per_word``, the log probability of an unseen word, for every word of a study,
    plus a ``bonus`` for each word seen with it in training. These log weights are rounded to
    integer millionths, so that sums are order-independent and suggestions are deterministic.
    """
    training_df = examples.filter(~col("held_out")).withColumn(
        "branch", explode("branches")
    )
    word_branch_pairs = training_df.select(explode("words").alias("word"), "branch")
    counts = materialize(word_branch_pairs.groupBy("word", "branch").count())
    vocab_size = counts.select("word").distinct().count()
    counts = with_group_aggregates(counts, ["branch"], "word", total=F.sum("count"))
    unseen_log_prob = log(SMOOTHING / (col("total") + SMOOTHING * vocab_size))
    weights = {
        "bonus": log1p(col("count") / SMOOTHING),
        "per_word": when(col("word") == PRIOR_TOKEN, unseen_log_prob).otherwise(0),
    }
    rounded = (
        F.round(weight * 1e6).cast("long").alias(name)
        for name, weight in weights.items()
    )
    return counts.select("word", "branch", *rounded)


def load_or_train(model_store: VersionedFolder, examples: DataFrame) -> DataFrame:
    """Load the saved model, first training it on ``examples`` and saving it if none exists."""
    if model_store.latest() is NO_COMMIT:
        model_store.publish(train_branch_model(examples))
    return model_store.read(MODEL_SCHEMA)


def suggest_branches(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Suggest a branch for each held-out or unlabelled study, or null if the model is empty."""
    scoring_df = examples.filter(col("held_out") | (size("branches") == 0))
    study_words = scoring_df.withColumn("n", size("words")).withColumn(
        "word", explode("words")
    )
    # Both sides are plain scans, so Spark's skew join handling can split a common word's partition.
    scores = (
        study_words.join(with_shuffle_hint(model), "word", "left")
        .groupBy(KEY, "held_out", "branch")
        .agg(F.sum(col("bonus") + col("n") * col("per_word")).alias("score"))
    )
    best_branch = F.max(struct("score", "branch"))["branch"]
    return scores.groupBy(KEY, "held_out").agg(best_branch.alias(SUGGESTION))


def _words(*paths: str) -> Column:
    text = lower(concat_ws(" ", *(text_at(PARSED_COLUMN, path) for path in paths)))
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}]+"), 0)
