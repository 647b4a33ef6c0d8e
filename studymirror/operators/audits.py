"""Data quality audits for rows that would make a merge ambiguous and for invalid change sequences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
)

from studymirror.functions.changes import is_operation
from studymirror.functions.columns import (
    digest,
    matching_labels,
    record,
    explode_records,
)
from studymirror.functions.json_values import (
    PARSED_COLUMN,
    canonical,
    text_at,
    with_parsed,
)
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.keys import bloom_prefilter
from studymirror.operators.merge import union_components
from studymirror.operators.sequences import (
    Lag,
    deduplicate_changes,
    slice_number,
    with_earlier,
)
from studymirror.runtime import repartition_small_input
from studymirror.schema import (
    CHANGE_ID,
    COMPONENT,
    COMPONENTS,
    CORE,
    DELETE,
    DERIVED,
    DOCUMENT,
    INSERT,
    KEY,
    OPERATION,
    Component,
)


def snapshot_key_audit(
    snapshot: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Report null, malformed and duplicate ids in a snapshot, one row per id and problem.

    A duplicate id is ``repeated`` if all its rows hold the same document, and ``conflicting``
    otherwise. Problem ids are identified from the key column alone, so only their documents are parsed.
    """
    is_null_key = col(KEY).isNull()
    is_malformed = ~col(KEY).rlike(rf"\A(?:{layout.key_pattern})\z")
    problem_keys = (
        snapshot.groupBy(KEY)
        .count()
        .filter(is_null_key | is_malformed | (col("count") > 1))
    )
    key_counts = (
        with_parsed(bloom_prefilter(snapshot, problem_keys.select(KEY)), DOCUMENT)
        .select(
            KEY, digest(coalesce(canonical(PARSED_COLUMN), DOCUMENT)).alias("document")
        )
        .groupBy(KEY)
        .agg(
            count("*").alias("row_count"),
            count_distinct("document").alias("distinct_documents"),
        )
    )
    is_duplicate = ~is_null_key & (col("row_count") > 1)
    checks = {
        "null_id": is_null_key,
        "bad_format": is_malformed,
        "repeated": is_duplicate & (col("distinct_documents") == 1),
        "conflicting": is_duplicate & (col("distinct_documents") > 1),
    }
    problem = explode(matching_labels(checks)).alias("problem")
    return key_counts.select(KEY, problem, "row_count", "distinct_documents")


def state_integrity_audit(
    core: DataFrame, derived: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Report integrity problems in the stored tables.

    Checks for null ids, duplicate ids, ids present in only one table, unparseable documents, and
    core documents whose embedded id does not match the row's key.
    """
    tables = {CORE: core, DERIVED: derived}

    def validate_documents(component: Component) -> DataFrame:
        is_parseable = col(PARSED_COLUMN).isNotNull()
        has_key_mismatch = is_parseable & ~text_at(
            PARSED_COLUMN, layout.key_path
        ).eqNullSafe(col(KEY))
        return with_parsed(
            repartition_small_input(tables[component]), component.column
        ).select(
            KEY,
            (~is_parseable).alias("unreadable"),
            (has_key_mismatch & lit(component == CORE)).alias("foreign"),
        )

    def summarize_problems(component: Component) -> Column:
        is_component_row = col(COMPONENT) == component.name
        has_key = col(KEY).isNotNull()
        row_count = count_if(is_component_row)
        checks = {
            "null_id": ~has_key,
            "repeated_id": has_key & (row_count > 1),
            "orphan": has_key & (row_count == count("*")),
            "unreadable": has_key & bool_or(is_component_row & col("unreadable")),
            "key_mismatch": has_key & bool_or(is_component_row & col("foreign")),
        }
        return record(
            component=lit(component.name),
            problems=matching_labels(checks),
            row_count=row_count,
        )

    return (
        union_components(validate_documents)
        .groupBy(KEY)
        .agg(
            *(
                summarize_problems(component).alias(component.name)
                for component in COMPONENTS
            )
        )
        .select(KEY, explode_records(col(component.name) for component in COMPONENTS))
        .filter(col("row_count") > 0)
        .select(COMPONENT, KEY, explode("problems").alias("problem"), "row_count")
    )


def change_log_sequence_audit(change_log: DataFrame) -> DataFrame:
    """Report INSERTs of studies that already exist and other changes to studies that do not.

    Either case indicates a missing or duplicated run.
    """
    changes = with_earlier(
        deduplicate_changes(change_log, OPERATION),
        slice_number(change_log),
        previous_operation=Lag(OPERATION),
    )
    was_present = coalesce(col("previous_operation") != DELETE, lit(False))
    invalid_changes = changes.filter(is_operation(INSERT) == was_present)
    return invalid_changes.select(CHANGE_ID, KEY, OPERATION, "previous_operation")
