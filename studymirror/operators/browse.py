"""Extract the derived section's unordered arrays in long format, in wide format or as individual terms."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    try_variant_get,
    when,
)

from studymirror.functions.columns import record, explode_records
from studymirror.functions.documents import get_derived_value
from studymirror.functions.json_edits import sort_json_array
from studymirror.functions.json_values import (
    PARSED_COLUMN,
    canonical,
    extract_element_fields,
    json_null_to_null,
    with_parsed,
)
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.documents import parse_per_study
from studymirror.runtime import repartition_small_input
from studymirror.schema import DERIVED, DOCUMENT, KEY

ARRAY_PATH = "array_path"

BROWSE_COLUMNS = {
    "condition_meshes": "conditionBrowseModule.meshes",
    "condition_ancestors": "conditionBrowseModule.ancestors",
    "condition_leaves": "conditionBrowseModule.browseLeaves",
    "condition_branches": "conditionBrowseModule.browseBranches",
    "intervention_meshes": "interventionBrowseModule.meshes",
    "intervention_ancestors": "interventionBrowseModule.ancestors",
    "intervention_leaves": "interventionBrowseModule.browseLeaves",
    "intervention_branches": "interventionBrowseModule.browseBranches",
}


def arrays_to_sort(
    snapshot: DataFrame,
    data_source: str = "source",
    layout: DocumentLayout = STUDY_LAYOUT,
) -> DataFrame:
    """Return one row per unordered array with multiple elements, preserving source element order."""
    arrays = _sortable_arrays(snapshot, data_source, layout)
    return arrays.withColumn("array_data", canonical("array")).drop("array")


def sorted_arrays(
    snapshot: DataFrame,
    data_source: str = "source",
    layout: DocumentLayout = STUDY_LAYOUT,
) -> DataFrame:
    """Return the same arrays as ``arrays_to_sort``, with the elements of each one sorted."""
    sorted_json = _by_sort_member(
        layout, lambda sort_key: sort_json_array(col("array"), sort_key)
    )
    arrays = _sortable_arrays(snapshot, data_source, layout)
    return arrays.withColumn("sorted_array_json", sorted_json).drop("array")


def browse_arrays_wide(
    snapshot: DataFrame,
    columns: Mapping[str, str] = BROWSE_COLUMNS,
    layout: DocumentLayout = STUDY_LAYOUT,
) -> DataFrame:
    """Return one row per document with a column per sorted array. Non-array values pass through."""

    def to_sorted_json(name: str, path: str) -> Column:
        sorted_json = sort_json_array(col(name), layout.unordered_arrays[path])
        return coalesce(sorted_json, canonical(json_null_to_null(col(name)))).alias(
            name
        )

    array_columns = (
        get_derived_value(PARSED_COLUMN, path, layout).alias(name)
        for name, path in columns.items()
    )
    arrays = with_parsed(repartition_small_input(snapshot), DOCUMENT).select(
        KEY, *array_columns
    )
    return arrays.select(
        KEY, *(to_sorted_json(name, path) for name, path in columns.items())
    )


def browse_terms(
    derived: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Explode the stored arrays into one row per element, with its position, code and label."""
    field_names = (*layout.unordered_arrays.values(), "term", "name")

    def build_array_struct(path: str) -> Column:
        elements = extract_element_fields(
            get_derived_value(PARSED_COLUMN, path, layout), *field_names
        )
        return record(array_path=lit(path), texts=elements)

    terms = (
        parse_per_study(
            derived,
            DERIVED.column,
            arrays=array(*map(build_array_struct, layout.unordered_arrays)),
        )
        .select(KEY, inline("arrays"))
        .select(KEY, ARRAY_PATH, posexplode("texts").alias("index", "element"))
    )
    return terms.select(
        KEY,
        ARRAY_PATH,
        (col("index") + 1).alias("position"),
        _by_sort_member(layout, col("element").getField).alias("code"),
        coalesce("element.term", "element.name").alias("label"),
    )


def _extract_arrays(
    df: DataFrame, text_column: str, layout: DocumentLayout
) -> DataFrame:
    """Return one row per input row and array path, with the path's value (of any type) as ``array``."""
    array_structs = (
        record(
            array_path=lit(path), array=get_derived_value(PARSED_COLUMN, path, layout)
        )
        for path in layout.unordered_arrays
    )
    return with_parsed(repartition_small_input(df), text_column).select(
        KEY, explode_records(array_structs)
    )


def _sortable_arrays(
    snapshot: DataFrame, data_source: str, layout: DocumentLayout
) -> DataFrame:
    has_second_element = try_variant_get("array", "$[1]", "variant").isNotNull()
    arrays = _extract_arrays(snapshot, DOCUMENT, layout).filter(has_second_element)
    return arrays.select(lit(data_source).alias("data_source"), "*")


def _by_sort_member(
    layout: DocumentLayout, build_expr: Callable[[str], Column]
) -> Column:
    """Return ``build_expr(sort_key)`` for the sort key configured for each row's array path."""
    sort_keys = layout.unordered_arrays
    cases = (
        when(
            col(ARRAY_PATH).isin(
                [path for path in sort_keys if sort_keys[path] == sort_key]
            ),
            build_expr(sort_key),
        )
        for sort_key in sorted(set(sort_keys.values()))
    )
    return coalesce(*cases)
