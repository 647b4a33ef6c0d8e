"""Cluster studies into topics based on their indexed condition and intervention terms."""

from functools import cache
from itertools import combinations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, SQLTransformer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    flatten,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
)

from studymirror.functions.documents import get_derived_value
from studymirror.functions.json_values import PARSED_COLUMN, extract_element_fields
from studymirror.operators.documents import parse_per_study
from studymirror.runtime import task_count
from studymirror.schema import DERIVED, KEY

# Ancestors are included so that studies of related conditions have terms in common.
TERM_ARRAYS = (
    "conditionBrowseModule.meshes",
    "conditionBrowseModule.ancestors",
    "interventionBrowseModule.meshes",
    "interventionBrowseModule.ancestors",
)
TERM_HASH_BUCKETS = 1 << 14
TOPICS = 16
CLUSTERS_PER_TOPIC = 4
LABEL_TERMS = 3

_TERMS_TYPE = "array<struct<code: string, name: string>>"


def extract_study_terms(derived: DataFrame) -> DataFrame:
    """Return each stored study's distinct ``terms`` (code and name) and an array of their ``codes``."""
    term_arrays = (
        extract_element_fields(get_derived_value(PARSED_COLUMN, path), "id", "term")
        for path in TERM_ARRAYS
    )
    all_terms = flatten(array_compact(array(*term_arrays)))
    terms = F.filter(all_terms, lambda term: term["id"].isNotNull()).cast(_TERMS_TYPE)
    studies = parse_per_study(derived, DERIVED.column, terms=array_distinct(terms))
    return studies.select(KEY, "terms", col("terms.code").alias("codes"))


def train_topic_model(
    studies: DataFrame, num_topics: int = TOPICS, seed: int = 0
) -> PipelineModel | None:
    """Fit k-means on TF-IDF vectors of the ``extract_study_terms`` output.

    Uses cosine distance because Euclidean distance assigns most sparse vectors to a single topic.
    With one centroid per topic, poor initialization often combines two topics permanently, so the
    model fits several clusters per topic and then merges the closest ones.

    Returns ``None`` if no study has terms.
    """
    spark = studies.sparkSession
    studies_with_terms = studies.filter(F.size("codes") > 0)
    if studies_with_terms.isEmpty():
        return None
    hashing_tf = HashingTF(
        inputCol="codes", outputCol="counts", numFeatures=TERM_HASH_BUCKETS, binary=True
    )
    # Add an empty document so no IDF weight is zero; cosine distance is undefined for zero vectors.
    corpus = studies_with_terms.select("codes").union(spark.range(1).select(array()))
    tfidf_model = Pipeline(
        stages=[hashing_tf, IDF(inputCol="counts", outputCol="features")]
    ).fit(corpus)

    # Initial centroids are sampled by row position, so fix the row order for reproducibility.
    partitioned = studies_with_terms.select(KEY, "codes").repartition(
        task_count(spark), KEY
    )
    kmeans = KMeans(
        k=num_topics * CLUSTERS_PER_TOPIC,
        distanceMeasure="cosine",
        maxIter=10,
        seed=seed,
    )
    kmeans_model = kmeans.fit(
        tfidf_model.transform(partitioned.sortWithinPartitions(KEY))
    )

    cluster_topics = _merge_clusters(
        kmeans_model.clusterCenters(), kmeans_model.summary.clusterSizes, num_topics
    )
    topic_expr = f"array({', '.join(map(str, cluster_topics))})[prediction]"
    topic_mapper = SQLTransformer(
        statement=f"SELECT *, {topic_expr} AS topic FROM __THIS__"
    )
    return PipelineModel([*tfidf_model.stages, kmeans_model, topic_mapper])


def assign_topics(model: PipelineModel | None, studies: DataFrame) -> DataFrame:
    """Assign a ``topic`` to each study from ``extract_study_terms``, or null if it has no terms."""
    unassigned = studies.select(KEY, "terms", lit(None).cast("int").alias("topic"))
    if model is None:
        return unassigned
    has_terms = F.size("terms") > 0
    assigned = model.transform(studies.filter(has_terms)).select(*unassigned.columns)
    return assigned.union(unassigned.filter(~has_terms))


def label_topics(assignments: DataFrame) -> DataFrame:
    """Return each study's topic, the topic's size, and a label built from its most frequent terms."""
    frequency_window = Window.partitionBy("topic").orderBy(desc("count"), "code")
    label = array_join(sort_array(collect_list(struct("rank", "name")))["name"], ", ")
    labels = (
        assignments.select("topic", inline("terms"))
        .groupBy("topic", "code")
        .agg(count("*").alias("count"), coalesce(F.min("name"), "code").alias("name"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= LABEL_TERMS)
        .groupBy("topic")
        .agg(label.alias("topic_label"))
    )
    sizes = assignments.groupBy("topic").agg(count("*").alias("topic_size"))
    topic_lookup = broadcast(sizes.join(labels, "topic"))
    labelled = assignments.join(topic_lookup, "topic", "left")
    return labelled.select(KEY, "topic", "topic_size", "topic_label")


def _merge_clusters(
    centroids: list[np.ndarray], sizes: list[int], num_topics: int
) -> list[int]:
    """Greedily merge clusters by smallest increase in k-means cost and return each cluster's topic."""
    weighted_centroids = np.array(
        [centroid * size for centroid, size in zip(centroids, sizes)]
    )
    gram_matrix = weighted_centroids @ weighted_centroids.T

    @cache
    def compute_cohesion(group: tuple[int, ...]) -> float:
        return np.sqrt(gram_matrix[np.ix_(group, group)].sum())

    def compute_merge_cost(pair: tuple[tuple[int, ...], ...]) -> float:
        return (
            compute_cohesion(pair[0])
            + compute_cohesion(pair[1])
            - compute_cohesion(pair[0] + pair[1])
        )

    groups = [(cluster,) for cluster in range(len(centroids))]
    while len(groups) > num_topics:
        best_pair = min(combinations(groups, 2), key=compute_merge_cost)
        groups = [group for group in groups if group not in best_pair] + [
            best_pair[0] + best_pair[1]
        ]
    topic_by_cluster = {
        cluster: topic for topic, group in enumerate(groups) for cluster in group
    }
    return [topic_by_cluster[cluster] for cluster in range(len(centroids))]
