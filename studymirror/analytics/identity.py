"""Entity resolution for studies using declared aliases, shared ids or content similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    col,
    count,
    explode,
    map_entries,
)

from studymirror.functions.json_trees import leaves
from studymirror.functions.json_values import (
    as_text,
    distinct_member_values,
    array_elements,
    is_of_type,
    peek_path,
)
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.graphs import connected_components, resolve_roots
from studymirror.operators.keys import greatest_per_key, drop_null_keys, bloom_prefilter
from studymirror.operators.similarity import similarity_join
from studymirror.operators.skew import with_shuffle_hint, with_group_aggregates
from studymirror.schema import CORE, DOCUMENT, KEY
from studymirror.sources.scratch import materialize

ALIASES_PATH = "protocolSection.identificationModule.nctIdAliases"
SECONDARY_IDS_PATH = "protocolSection.identificationModule.secondaryIdInfos"


def resolve_alias_chains(snapshot: DataFrame, core: DataFrame) -> DataFrame:
    """Resolve each retired id to its current study id, following merges transitively.

    Each record lists the ids that were merged into it. An alias listed by several records maps to
    the largest study id. ``final_id`` is null if the alias chain leads into a cycle.
    """
    records = drop_null_keys(
        snapshot.select(KEY, DOCUMENT).union(core.select(KEY, CORE.column))
    )
    alias = col("alias")
    edges = (
        records.select(
            KEY,
            explode(array_elements(peek_path(col(DOCUMENT), ALIASES_PATH))).alias(
                "alias"
            ),
        )
        .filter(is_of_type(alias, "STRING") & (as_text(alias) != col(KEY)))
        .groupBy(as_text(alias).alias("node"))
        .agg(F.max(KEY).alias("target"))
    )
    resolved = resolve_roots(edges)
    # Many aliases can resolve to one study, so check snapshot membership with a group aggregate
    # to avoid a skewed join.
    snapshot_ids = drop_null_keys(snapshot).select(col(KEY).alias("root"))
    is_snapshot_row = col("node").isNull()
    combined = resolved.unionByName(snapshot_ids, allowMissingColumns=True)
    flagged = with_group_aggregates(
        combined, ["root"], "node", is_listed=bool_or(is_snapshot_row)
    )
    return flagged.filter(~is_snapshot_row).select(
        col("node").alias("alias_id"),
        col("root").alias("final_id"),
        col("hops").cast("int"),
        "is_listed",
    )


def group_linked_studies(snapshot: DataFrame) -> DataFrame:
    """Group studies into connected components by shared secondary ids.

    Returns each study with its group's minimum study id and size. A study is linked only to the
    minimum study id for each of its secondary ids. This yields the same components as linking all
    pairs, with one edge per occurrence of a secondary id.
    """
    secondary_ids = distinct_member_values(
        peek_path(col(DOCUMENT), SECONDARY_IDS_PATH), "id"
    )
    secondary_id = explode(array_remove(secondary_ids, "")).alias("secondary_id")
    id_pairs = materialize(
        drop_null_keys(snapshot).select(KEY, secondary_id).distinct()
    )
    edges = with_group_aggregates(id_pairs, ["secondary_id"], KEY, least=F.min(KEY))
    roots = connected_components(
        edges.filter(col(KEY) != col("least")).select(KEY, "least")
    )

    default_roots = drop_null_keys(snapshot).select(KEY, col(KEY).alias("root"))
    studies = (
        default_roots.union(roots).groupBy(KEY).agg(F.min("root").alias("group_id"))
    )
    return with_group_aggregates(studies, ["group_id"], KEY, group_size=count("*"))


def match_rekeyed_studies(
    snapshot: DataFrame,
    core: DataFrame,
    threshold: Fraction = Fraction(3, 5),
    layout: DocumentLayout = STUDY_LAYOUT,
) -> DataFrame:
    """Match deleted studies to new ones with a feature similarity of at least ``threshold``.

    A feature is the (path, value) pair of a core field other than the key.
    """

    def extract_unmatched_features(df: DataFrame, other_df: DataFrame) -> DataFrame:
        unmatched_keys = drop_null_keys(df).select(KEY).distinct()
        unmatched_keys = unmatched_keys.join(
            with_shuffle_hint(drop_null_keys(other_df).select(KEY).distinct()),
            KEY,
            "left_anti",
        )
        studies = greatest_per_key(bloom_prefilter(df, unmatched_keys)).join(
            with_shuffle_hint(unmatched_keys), KEY
        )
        features = leaves(col("text"), skipped=(layout.key_path, layout.derived_member))
        return studies.select(
            col(KEY).alias("id"), map_entries(features).alias("items")
        )

    stored = core.select(KEY, col(CORE.column).alias("text"))
    incoming = snapshot.select(KEY, col(DOCUMENT).alias("text"))
    deleted = extract_unmatched_features(stored, incoming)
    inserted = extract_unmatched_features(incoming, stored)
    return similarity_join(deleted, inserted, threshold).toDF(
        "old_id", "new_id", "similarity"
    )
