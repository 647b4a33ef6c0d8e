"""Profile schema-less JSON documents: paths, types, cardinalities and schema drift."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from types import NoneType

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studymirror.functions.columns import record, explode_records
from studymirror.functions.json_trees import (
    ExactNumber,
    canonical_text,
    load_document,
    walk_values,
)
from studymirror.operators.downloads import (
    NEXT,
    PREVIOUS,
    download_window,
    is_in_next_download,
    is_in_previous_download,
    with_adjacent_downloads,
)
from studymirror.runtime import repartition_small_input
from studymirror.schema import DOCUMENT, DOWNLOAD
from studymirror.sources.arrow import to_batches

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    ExactNumber: "number",
    bool: "boolean",
    NoneType: "null",
}

# Theta sketches keep the 2**14 smallest hashes. They are exact up to that many distinct values, have
# a standard error of 0.8% above that, and do not depend on row order.
SKETCH_BITS = 14
SKETCHES_PER_MERGE = 1000


def profile_paths(
    documents: DataFrame,
    by: Sequence[str] = (),
    type_names: Mapping[type, str] = JSON_TYPES,
) -> DataFrame:
    """Count documents and occurrences for every JSON path and value type, at any depth.

    A document has hundreds of values, so counts are pre-aggregated per Arrow batch before they are
    returned to the JVM.
    """
    schema = StructType([documents.schema[name] for name in by])
    schema.add("path", "string").add("json_type", "string")
    schema.add("documents", "long").add("occurrences", "long")
    arrow_schema = to_arrow_schema(schema)

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[tuple, tuple[Counter, Counter]] = {}
            for text, *group in zip(*(column.to_pylist() for column in batch.columns)):
                values = walk_values(load_document(text) or {})
                typed_paths = [
                    (path, type_names[type(value)]) for path, value in values
                ]
                doc_counts, occurrences = counts.setdefault(
                    tuple(group), (Counter(), Counter())
                )
                doc_counts.update(set(typed_paths))
                occurrences.update(typed_paths)
            rows = (
                (*group, *typed_path, doc_counts[typed_path], count)
                for group, (doc_counts, occurrences) in counts.items()
                for typed_path, count in occurrences.items()
            )
            yield from to_batches(rows, arrow_schema)

    return (
        repartition_small_input(documents.select(DOCUMENT, *by))
        .mapInArrow(count_paths, schema)
        .groupBy(*by, "path", "json_type")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("occurrences").alias("occurrences"),
        )
    )


def estimate_path_cardinality(documents: DataFrame) -> DataFrame:
    """Return the count and approximate distinct count of non-null scalar values per path."""
    schema = (
        StructType()
        .add("path", "string")
        .add("value", "string")
        .add("occurrences", "long")
    )
    arrow_schema = to_arrow_schema(schema)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Include the type in the key because True == 1 in Python.
            counts = Counter(
                (path, type(value), value)
                for text in batch.column(0).to_pylist()
                for path, value in walk_values(load_document(text) or {})
                if type(value) not in (dict, list, NoneType)
            )
            rows = (
                (path, canonical_text(value), n)
                for (path, _, value), n in counts.items()
            )
            yield from to_batches(rows, arrow_schema)

    # Every task produces a sketch for every path, so merge the sketches in two stages.
    total_count = F.sum("occurrences").alias("occurrences")
    approx_distinct = theta_sketch_estimate(theta_union_agg("sketch", SKETCH_BITS))
    return (
        repartition_small_input(documents.select(DOCUMENT))
        .mapInArrow(count_values, schema)
        .groupBy("path", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .agg(total_count, theta_sketch_agg("value", SKETCH_BITS).alias("sketch"))
        .groupBy("path")
        .agg(total_count, approx_distinct.alias("distinct_values"))
    )


def schema_drift(history: DataFrame) -> DataFrame:
    """Return the paths and value types that were added or removed in each download."""
    window = download_window("path", "json_type")
    is_added = col(PREVIOUS).isNotNull() & ~is_in_previous_download(window)
    is_removed_in_next = col(NEXT).isNotNull() & ~is_in_next_download(window)
    drift_events = [
        when(
            col("appeared"), record(download_date=col(DOWNLOAD), drift=lit("appeared"))
        ),
        when(col("vanishes"), record(download_date=col(NEXT), drift=lit("vanished"))),
    ]
    return (
        with_adjacent_downloads(
            profile_paths(history, [DOWNLOAD]), history.select(DOWNLOAD).distinct()
        )
        .withColumns({"appeared": is_added, "vanishes": is_removed_in_next})
        .select("path", "json_type", "documents", explode_records(drift_events))
        .select(DOWNLOAD, "path", "json_type", "drift", "documents")
    )
