"""Summary counts for change sets and stored tables. No report reads a payload column."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    rank,
    struct,
    to_json,
    when,
)

from studymirror.functions.changes import pattern_from_components, names
from studymirror.functions.columns import matching_labels, record, explode_records
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.versions import pick_version
from studymirror.schema import (
    COLUMNS_TO_UPDATE,
    COMPONENTS,
    CORE,
    DERIVED,
    ENVELOPE,
    OPERATION,
    STAMP,
)

# Row labels used in the reports.
COUNT_LABELS = {
    CORE.name: "CORE UPSERTS",
    DERIVED.name: "DERIVED UPSERTS",
    "deletions": "DELETIONS",
    "upserts": "TOTAL UPSERTS",
}
CHANGES_LABELS = {CORE: "CORE TABLE CHANGES", DERIVED: "DERIVED TABLE CHANGES"}
TABLE_LABELS = {CORE: "CORE TABLE", DERIVED: "DERIVED TABLE"}


def change_counts(upserts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Count upserts per table, deletions and total upserts. A study can count for both tables."""
    counts = (
        record(type=lit(label), count=col(name)) for name, label in COUNT_LABELS.items()
    )
    return _count_changes(upserts, deletions).select(explode_records(counts))


def change_patterns(upserts: DataFrame) -> DataFrame:
    """Return the count and percentage of upserts targeting the core table, derived table or both."""
    pattern_counts = upserts.groupBy(
        pattern_from_components().alias("change_pattern")
    ).agg(F.count("*").alias("record_count"))
    # Both windows see at most four rows. Decimals keep a value such as 0.125 exact until rounded.
    count = col("record_count")
    total = F.sum(count).over(Window.partitionBy())
    percentage = F.round(
        (count * 100).cast("decimal(18,0)") / total.cast("decimal(18,0)"), 2
    )
    return pattern_counts.select(
        "*",
        percentage.cast("double").alias("percentage"),
        rank().over(Window.orderBy(count.desc())).alias("position"),
    ).orderBy("position", "change_pattern")


def apply_summary(upserts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Count changes per table and operation. The counts are of requests, not affected rows."""
    target_tables = matching_labels(
        {label: names(comp) for comp, label in CHANGES_LABELS.items()}
    )
    upsert_counts = (
        upserts.select(explode(target_tables).alias("table_name"), OPERATION)
        .groupBy("table_name", OPERATION)
        .agg(F.count("*").alias("record_count"))
    )
    deletion_counts = deletions.agg(F.count("*").alias("record_count")).select(
        explode(lit(list(CHANGES_LABELS.values()))).alias("table_name"),
        lit(COUNT_LABELS["deletions"]).alias(OPERATION),
        "record_count",
    )
    return upsert_counts.unionByName(deletion_counts)


def pending_table_writes(
    upserts: DataFrame,
    deletions: DataFrame,
    versions: DataFrame,
    layout: DocumentLayout = STUDY_LAYOUT,
) -> DataFrame:
    """Report whether a change set writes to each stored table, along with the commit metadata."""
    tables = (
        record(table_name=lit(comp.table), upserts=col(comp.name))
        for comp in COMPONENTS
    )
    version = pick_version(versions, layout).select(struct(STAMP, ENVELOPE)).scalar()
    counts = _count_changes(upserts, deletions).withColumn("version", version)
    should_apply = (col("upserts") > 0) | (col("deletions") > 0)
    return counts.select(explode_records(tables), "deletions", "version").select(
        "table_name",
        "upserts",
        "deletions",
        should_apply.alias("should_apply"),
        when(should_apply, col("version")[STAMP]).alias(STAMP),
        when(should_apply, col("version")[ENVELOPE]).alias(ENVELOPE),
        when(should_apply, to_json(array("table_name"))).alias("tables_updated"),
    )


def table_stats(core: DataFrame, derived: DataFrame) -> DataFrame:
    """Return the row count of each stored table."""
    counts = [
        df.agg(
            lit(TABLE_LABELS[comp]).alias("table_name"),
            F.count("*").alias("total_records"),
        )
        for df, comp in zip((core, derived), COMPONENTS)
    ]
    return counts[0].unionByName(counts[1])


def _count_changes(upserts: DataFrame, deletions: DataFrame) -> DataFrame:
    """Return a single row with the counts of upserts per component, total upserts and deletions."""
    requests = upserts.select(
        COLUMNS_TO_UPDATE, lit(False).alias("deletes")
    ).unionByName(
        deletions.select(lit(True).alias("deletes")), allowMissingColumns=True
    )
    return requests.agg(
        *(count_if(names(comp)).alias(comp.name) for comp in COMPONENTS),
        count_if(~col("deletes")).alias("upserts"),
        count_if("deletes").alias("deletions"),
    )
