"""Run the daily sync on catalog tables and audit the resulting changes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from studymirror.errors import MalformedInputError, VersionError
from studymirror.operators.diff import compute_stored_digests
from studymirror.operators.merge import union_components
from studymirror.plans.mirror import Mirror
from studymirror.plans.reporting import LOG
from studymirror.plans.stages import run_stages
from studymirror.schema import KEY, Component
from studymirror.sources.stored import get_catalog_sort_column


def run_with_audit(mirror: Mirror, archive_folder: str) -> DataFrame:
    """Run all stages on a registered mirror, and compare its catalog tables before and after.

    Returns one row per component. ``outcome`` is ``applied`` on success, or ``malformed`` or
    ``bad_stamps`` if ``run_stages`` fails and leaves the tables unchanged. The counts are of ids as
    read through the catalog.
    """
    spark = mirror.spark
    table_names = {
        component: table.catalog_name() for component, table in mirror.tables.items()
    }
    before = {component: spark.table(name) for component, name in table_names.items()}
    try:
        run_stages(mirror, archive_folder)
        outcome = "applied"
    except (MalformedInputError, VersionError) as error:
        LOG.error(
            "The download in %s is refused: %s",
            archive_folder,
            str(error).splitlines()[0],
        )
        outcome = "bad_stamps" if isinstance(error, VersionError) else "malformed"

    def audit_component(component: Component) -> DataFrame:
        counts = _count_differences(
            before[component], spark.table(table_names[component]), component
        )
        sort_order = lit(get_catalog_sort_column(spark, table_names[component]))
        return counts.select(
            lit(outcome).alias("outcome"), "*", sort_order.alias("sort_order")
        )

    return union_components(audit_component)


def _count_differences(
    before: DataFrame, after: DataFrame, component: Component
) -> DataFrame:
    """Return one row counting a registered table's inserted, replaced, deleted and total ids."""
    # Files are never overwritten, so an unchanged file set means unchanged content.
    if set(before.inputFiles()) == set(after.inputFiles()):
        zeros = (
            lit(0).cast("long").alias(name)
            for name in ("inserted", "replaced", "deleted")
        )
        return after.agg(*zeros, count("*").alias("total_records"))

    old_digests = compute_stored_digests(before, component).toDF(KEY, "was_held", "old")
    new_digests = compute_stored_digests(after, component).toDF(KEY, "is_held", "new")
    is_matched = col("was_held") & col("is_held")
    return old_digests.join(new_digests, KEY, "full").agg(
        count_if(col("was_held").isNull()).alias("inserted"),
        count_if(is_matched & ~col("old").eqNullSafe(col("new"))).alias("replaced"),
        count_if(col("is_held").isNull()).alias("deleted"),
        count("is_held").alias("total_records"),
    )
