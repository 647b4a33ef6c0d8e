"""Infer and apply one nested schema to JSON documents, so that readers need not parse them."""

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    desc,
    exists,
    from_json,
    length,
    lit,
    map_from_entries,
    regexp_extract,
    substring_index,
    to_json,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from studymirror.functions.json_values import (
    PARSED_COLUMN,
    get_child,
    array_elements,
    contains_long_number,
    members,
    with_parsed,
)
from studymirror.operators.profile import JSON_TYPES, profile_paths
from studymirror.operators.skew import with_group_aggregates
from studymirror.runtime import repartition_small_input
from studymirror.schema import DOCUMENT, KEY
from studymirror.sources.scratch import temporary_table

SCHEMA_MISMATCH = "misfit_record"
MAX_TYPED_PATHS = 20_000
MAX_MEMBERS = 500
# Metadata key set on the fields of a struct whose JSON object also has members not in the schema.
PARTIAL = "beside_untyped_members"

_SCALARS = {
    "string": StringType(),
    "boolean": BooleanType(),
    "integer": LongType(),
    "number": DoubleType(),
}


def infer_schema(
    documents: DataFrame,
    max_paths: int = MAX_TYPED_PATHS,
    max_members: int = MAX_MEMBERS,
) -> StructType:
    """Infer a nested schema from all documents, using the most frequent type for each path.

    Spark's own inference falls back to a string on any conflict, so a single outlier would turn a
    whole array of objects back into JSON text.

    No document can fail the job or empty its output. A member is omitted if it is the rarer of two
    names that differ only in case, if it is rare in an object with more than ``max_members`` names,
    or if it is not among the ``max_paths`` most frequent paths. ``parse_typed_documents`` still
    preserves its value.
    """
    profile = profile_paths(documents, type_names={**JSON_TYPES, int: "integer"})
    with temporary_table(_build_path_tree(profile)) as paths:
        typed_paths = _select_typed_paths(paths, max_members).take(max_paths)

    type_counts: dict[str, Counter] = defaultdict(Counter)
    members_by_parent: dict[str, dict[str, Row]] = defaultdict(dict)
    for row in typed_paths:
        type_counts[row["path"]].update(row["types"])
        if row["name"]:
            members_by_parent[row["parent"]].setdefault(row["name"].lower(), row)

    def build_struct(prefix: str) -> StructType:
        children = sorted(
            members_by_parent[prefix].values(), key=lambda row: row["name"]
        )
        metadata = (
            {PARTIAL: True}
            if children and children[0]["siblings"] > len(children)
            else {}
        )
        return StructType(
            [
                StructField(r["name"], infer_type(r["path"]), True, metadata)
                for r in children
            ]
        )

    def infer_type(path: str) -> DataType:
        type_name = _most_common_type(type_counts[path])
        if type_name == "array":
            return ArrayType(infer_type(path + "[]"))
        if type_name == "object" and (struct := build_struct(path + ".")).fields:
            return struct
        return _SCALARS.get(type_name, StringType())

    return build_struct("")


def parse_typed_documents(snapshot: DataFrame, schema: StructType) -> DataFrame:
    """Parse each document of a snapshot into one typed column per top-level member.

    A value of another type is cast where possible, such as the count ``"12"``, and is null
    otherwise. To avoid data loss, such a row also keeps its raw JSON in ``misfit_record``, as does
    a row with a member not in the schema. An object without typed members is stored as JSON text.
    """
    if not schema.fields:
        return snapshot.select(KEY, col(DOCUMENT).alias(SCHEMA_MISMATCH))
    strict_schema = StructType([*schema, StructField(SCHEMA_MISMATCH, StringType())])
    corrupt_record = from_json(
        DOCUMENT, strict_schema, {"columnNameOfCorruptRecord": SCHEMA_MISMATCH}
    )[SCHEMA_MISMATCH]
    parsed = col(PARSED_COLUMN)
    native_parsed = try_parse_json(DOCUMENT)
    loses_precision = contains_long_number(to_json(parsed))
    rescued_record = when(
        loses_precision | _has_untyped_member(parsed, schema), col(DOCUMENT)
    )
    typed_df = with_parsed(repartition_small_input(snapshot), DOCUMENT).select(
        KEY,
        when(loses_precision, native_parsed)
        .otherwise(parsed)
        .try_cast(schema)
        .alias("typed"),
        rescued_record.otherwise(corrupt_record).alias(SCHEMA_MISMATCH),
    )
    return typed_df.select(KEY, "typed.*", SCHEMA_MISMATCH)


def _build_path_tree(profile: DataFrame) -> DataFrame:
    """Return each path with its ``types``, ``parent`` and ``name`` (null for array elements)."""
    paths = profile.groupBy("path").agg(
        map_from_entries(collect_list(F.struct("json_type", "occurrences"))).alias(
            "types"
        ),
        F.sum("documents").alias("documents"),
    )
    name = when(~col("path").endswith("[]"), substring_index("path", ".", -1))
    return paths.withColumns(
        {"name": name, "parent": regexp_extract("path", r"(?s).*\.", 0)}
    )


def _select_typed_paths(paths: DataFrame, max_members: int) -> DataFrame:
    """Select the paths eligible for a column, most frequent first so parents precede children."""
    member_frequency = when(col("name").isNotNull(), col("documents"))
    recurring_frequency = when(col("documents") > 1, member_frequency)
    totals = {"siblings": F.count(member_frequency), "uses": F.sum(recurring_frequency)}
    with_totals = with_group_aggregates(paths, ["parent"], "path", **totals)
    # Fewer than ``max_members`` names can each exceed 1 / ``max_members`` of an object's ``uses``.
    is_common = recurring_frequency * max_members > col("uses")
    typed_paths = with_totals.filter(
        col("name").isNull() | (col("siblings") <= max_members) | is_common
    )
    return typed_paths.orderBy(desc("documents"), length("path"), "path")


def _has_untyped_member(value: Column, data_type: DataType) -> Column:
    """Check for members not in the schema, inspecting only objects marked ``PARTIAL``."""
    if PARTIAL not in data_type.json():
        return lit(False)
    if isinstance(data_type, ArrayType):
        return exists(
            array_elements(value),
            lambda e: _has_untyped_member(e, data_type.elementType),
        )
    checks = [
        _has_untyped_member(get_child(value, f.name), f.dataType) for f in data_type
    ]
    if PARTIAL in data_type[0].metadata:
        checks.append(
            exists(members(value), lambda entry: ~entry["key"].isin(data_type.names))
        )
    return array_contains(array(*checks), True)


def _most_common_type(occurrences: Counter) -> str:
    counts = Counter(
        {name: count for name, count in occurrences.items() if name != "null"}
    )
    if "number" in counts:
        counts["number"] += counts.pop("integer", 0)
    return max(counts, key=lambda name: (counts[name], name), default="string")
