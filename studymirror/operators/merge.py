"""Route a change set to the stored tables and compute its effect on them.

A *feed* is the part of a change set that applies to one table: rows of id, ``operation`` (UPSERT or
DELETE) and ``payload``.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from studymirror.functions.changes import is_operation, names
from studymirror.functions.columns import digest, record, explode_records
from studymirror.operators.diff import compute_stored_digests
from studymirror.operators.keys import greatest_per_key, drop_null_keys, bloom_prefilter
from studymirror.operators.skew import with_shuffle_hint
from studymirror.schema import (
    COLUMNS_TO_UPDATE,
    COMPONENT,
    COMPONENTS,
    CORE,
    DELETE,
    DERIVED,
    INSERT,
    KEY,
    OPERATION,
    PAYLOAD,
    STAMP,
    UPDATE,
    UPSERT,
    Component,
)


def union_components(build_df: Callable[[Component], DataFrame]) -> DataFrame:
    """Union the rows of both components, labelled with a leading ``component`` column."""
    dfs = (
        build_df(comp).select(lit(comp.name).alias(COMPONENT), "*")
        for comp in COMPONENTS
    )
    return reduce(DataFrame.unionByName, dfs)


def select_component_upserts(upserts: DataFrame, component: Component) -> DataFrame:
    """Select the upserts that target a component's column, aliasing that column as ``payload``."""
    payload = col(component.column).alias(PAYLOAD)
    return upserts.filter(names(component)).select(
        KEY, payload, OPERATION, COLUMNS_TO_UPDATE
    )


def build_component_feed(
    upserts: DataFrame, deletions: DataFrame, component: Component
) -> DataFrame:
    """Build one table's feed from its own upserts and all deletions."""
    upsert_feed = select_component_upserts(upserts, component).select(
        KEY, lit(UPSERT).alias("operation"), OPERATION, PAYLOAD
    )
    delete_feed = deletions.select(KEY, lit(DELETE).alias("operation"), OPERATION)
    return upsert_feed.unionByName(delete_feed, allowMissingColumns=True)


def change_feed(upserts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Union the feeds of both tables without deduplicating or dropping rows."""
    return union_components(lambda comp: build_component_feed(upserts, deletions, comp))


def deduplicate_feed(feed: DataFrame, *extra_cols: Column) -> DataFrame:
    """Keep one request per id, preferring a deletion, then the upsert with the maximum payload."""
    is_delete = (col("operation") == DELETE).alias("deletes")
    return greatest_per_key(feed.select(KEY, is_delete, PAYLOAD, *extra_cols))


def merge_feed(stored: DataFrame, feed: DataFrame, component: Component) -> DataFrame:
    """Merge a feed into a stored table that has one row per id. The merge is idempotent.

    An upsert inserts or replaces the payload. Both inputs have a ``version_holder`` column, which is
    updated only if the row changes. Deleting a missing id is a no-op. The merge is a single join on
    the id, so if the table is bucketed by id, only the feed is shuffled.
    """
    requests = deduplicate_feed(feed, col(STAMP).alias("new_stamp"))
    is_unchanged = col("deletes").isNull() | (col(PAYLOAD) == col(component.column))
    payload = when(is_unchanged, col(component.column)).otherwise(col(PAYLOAD))
    stamp = when(is_unchanged, col(STAMP)).otherwise(col("new_stamp"))
    merged = stored.join(requests, KEY, "full").filter(~col("deletes").eqNullSafe(True))
    return merged.select(KEY, payload.alias(component.column), stamp.alias(STAMP))


def build_inverse_feed(
    stored: DataFrame, feed: DataFrame, component: Component
) -> DataFrame:
    """Build the feed that rolls back ``feed``, skipping no-op requests."""
    pre_image = lookup_stored_rows(stored.select(KEY, component.column, STAMP), feed)
    row_exists = col("held").isNotNull()
    is_delete = col("deletes")
    old_payload = col(component.column)
    changes_row = when(
        row_exists, is_delete | ~old_payload.eqNullSafe(col(PAYLOAD))
    ).otherwise(~is_delete)
    inverse_operation = when(row_exists, UPSERT).otherwise(DELETE)
    return (
        deduplicate_feed(feed)
        .join(with_shuffle_hint(pre_image.withColumn("held", lit(True))), KEY, "left")
        .filter(changes_row)
        .select(
            KEY, inverse_operation.alias("operation"), old_payload.alias(PAYLOAD), STAMP
        )
    )


def lookup_stored_rows(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """Return one stored row per requested id, plus any Bloom filter false positives.

    All other rows are filtered out before the shuffle.
    """
    return greatest_per_key(bloom_prefilter(stored, requests.select(KEY)))


def dry_run(
    upserts: DataFrame, deletions: DataFrame, core: DataFrame, derived: DataFrame
) -> DataFrame:
    """Report the effect a change set would have on each targeted row, without applying it.

    ``effect`` is inserted, replaced, unchanged, deleted or absent. ``stale`` flags an INSERT of an
    existing study or an UPDATE of a missing one, meaning the tables have changed since the diff.
    """
    requests = upserts.unionByName(
        deletions.select(KEY, lit(True).alias("deletes")), allowMissingColumns=True
    )
    component_aggs = (
        record(
            upserts=count_if(names(comp)),
            digest=digest(F.max(when(names(comp), col(comp.column)))),
            inserts=count_if(names(comp) & is_operation(INSERT)),
            updates=count_if(names(comp) & is_operation(UPDATE)),
        ).alias(comp.name)
        for comp in COMPONENTS
    )
    studies = (
        drop_null_keys(requests)
        .groupBy(KEY)
        .agg(count("deletes").alias("deletions"), *component_aggs)
    )
    for stored, comp in zip((core, derived), COMPONENTS):
        digests = compute_stored_digests(
            lookup_stored_rows(stored.select(KEY, comp.column), requests), comp
        )
        studies = studies.join(with_shuffle_hint(digests), KEY, "left")

    def build_outcome(component: Component) -> Column:
        upsert_stats = col(component.name)
        row_exists = col(component.held).isNotNull()
        study_exists = coalesce(CORE.held, DERIVED.held).isNotNull()
        effect = (
            when(col("deletions") > 0, when(row_exists, "deleted").otherwise("absent"))
            .when(~row_exists, "inserted")
            .when(upsert_stats["digest"].eqNullSafe(col(component.digest)), "unchanged")
            .otherwise("replaced")
        )
        return record(
            component=lit(component.name),
            nct_id=col(KEY),
            requests=upsert_stats["upserts"] + col("deletions"),
            effect=effect,
            stale=when(study_exists, upsert_stats["inserts"]).otherwise(
                upsert_stats["updates"]
            )
            > 0,
        )

    return studies.select(explode_records(map(build_outcome, COMPONENTS))).filter(
        col("requests") > 0
    )
