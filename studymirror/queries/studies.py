"""Queries on study attributes and relationships between studies."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from studymirror.analytics import identity, studies, terms
from studymirror.models import branches, topics
from studymirror.models.saved import load_or_train
from studymirror.runtime import run_concurrently
from studymirror.schema import CORE, DERIVED, KEY
from studymirror.sources.scratch import materialize, scratch_folder, temporary_table
from studymirror.sources.tables import (
    range_partition_by_key,
    read_table,
    read_tables,
    write_table,
)
from studymirror.sources.versioned import VersionedFolder


def study_summary_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a summary table with one typed row per stored study, sorted by id."""
    summary = materialize(
        studies.build_study_summary(read_table(spark, data_dir, CORE.table))
    )
    return materialize(range_partition_by_key(summary), output)


def study_detail_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write study sites, interventions, conditions, keywords and outcomes as five tables.

    Each table is written to a folder named after it. Returns the union of the written tables.
    """
    output = output or scratch_folder(spark, "details")
    with temporary_table(
        studies.extract_study_details(read_table(spark, data_dir, CORE.table))
    ) as details:
        tables = studies.build_detail_tables(details)
        write_actions = (
            partial(write_table, df, f"{output}/{name}") for name, df in tables.items()
        )
        written_dfs = run_concurrently(spark, *write_actions)
    labeled_dfs = (
        df.withColumn("table_name", lit(name)) for name, df in zip(tables, written_dfs)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labeled_dfs
    ).select(
        "table_name",
        KEY,
        "position",
        "name",
        "kind",
        "city",
        "country",
        "latitude",
        "longitude",
    )


def condition_intervention_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and recruiting studies for each condition-intervention pair."""
    tables = read_tables(spark, data_dir, CORE.table, DERIVED.table)
    return terms.count_condition_intervention_pairs(*tables)


def resolve_alias_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each retired id to its current study."""
    tables = read_tables(spark, data_dir, "study_snapshot", CORE.table)
    return identity.resolve_alias_chains(*tables)


def linked_study_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records that are linked by shared secondary ids."""
    return identity.group_linked_studies(read_table(spark, data_dir, "study_snapshot"))


def suggest_condition_branch(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict a condition branch for each unindexed or held-out study.

    Loads the model at ``model_path`` if it exists; otherwise trains one and saves it there.
    """
    examples = materialize(
        branches.build_branch_examples(read_table(spark, data_dir, "study_snapshot"))
    )
    model_store = VersionedFolder(spark, model_path or scratch_folder(spark, "model"))
    return branches.suggest_branches(
        branches.load_or_train(model_store, examples), examples
    )


def cluster_studies_by_terms(
    spark: SparkSession,
    data_dir: str,
    count: int = topics.TOPICS,
    model_path: str | None = None,
) -> DataFrame:
    """Return each stored study's assigned topic, with the topic's size and label.

    Loads the model at ``model_path`` if it exists; otherwise trains one and saves it there.
    """
    study_terms = materialize(
        topics.extract_study_terms(read_table(spark, data_dir, DERIVED.table))
    )
    model = load_or_train(
        spark, model_path, lambda: topics.train_topic_model(study_terms, count)
    )
    return topics.label_topics(materialize(topics.assign_topics(model, study_terms)))
