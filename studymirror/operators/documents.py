"""Parse, normalize, patch and extract paths from the JSON documents in a table."""

from collections.abc import Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, lit, when

from studymirror.functions.columns import record, explode_records
from studymirror.functions.json_edits import NormalizationRules, merge_patch, normalize
from studymirror.functions.json_values import (
    PARSED_COLUMN,
    as_text,
    canonical,
    array_elements,
    member,
    peek_path,
    with_parsed,
)
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.keys import deduplicate_by_max_text
from studymirror.runtime import repartition_small_input
from studymirror.schema import DOCUMENT, KEY


def parse_per_study(rows: DataFrame, text_column: str, **columns: Column) -> DataFrame:
    """Deduplicate by id, keeping the maximum text, and compute ``columns`` from ``PARSED_COLUMN``.

    Ids whose maximum text is not a valid document are dropped.
    """
    parse = partial(with_parsed, text_column=text_column)
    is_document = col(PARSED_COLUMN).isNotNull()
    studies = deduplicate_by_max_text(
        rows, text_column, [KEY], parse, is_document=is_document, **columns
    )
    return studies.filter("is_document").drop("is_document")


def with_keys(documents: DataFrame, layout: DocumentLayout = STUDY_LAYOUT) -> DataFrame:
    """Build a snapshot by extracting the key from each raw document. Missing keys are null."""
    return documents.select(
        as_text(peek_path(col(DOCUMENT), layout.key_path)).alias(KEY), DOCUMENT
    )


def normalize_documents(snapshot: DataFrame, rules: NormalizationRules) -> DataFrame:
    """Normalize each document to canonical JSON using ``rules``. Invalid documents become null."""
    normalized = normalize(col(PARSED_COLUMN), rules).alias(DOCUMENT)
    return with_parsed(repartition_small_input(snapshot), DOCUMENT).select(
        KEY, normalized
    )


def extract_paths(snapshot: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return one row per document and path, with the value's JSON, text and array length."""
    path_structs = (
        record(path=lit(path), value=member(PARSED_COLUMN, path)) for path in paths
    )
    value = col("value")
    return (
        with_parsed(repartition_small_input(snapshot), DOCUMENT)
        .select(KEY, explode_records(path_structs))
        .select(
            KEY,
            "path",
            canonical(value).alias("value_json"),
            as_text(value).alias("value_text"),
            array_size(array_elements(value)).alias("array_length"),
        )
    )


def patch_documents(snapshot: DataFrame, patch: Mapping[str, Any]) -> DataFrame:
    """Apply an RFC 7386 merge patch to each document. Invalid documents become null."""
    document = col(PARSED_COLUMN)
    patched = when(document.isNotNull(), merge_patch(document, patch))
    return with_parsed(repartition_small_input(snapshot), DOCUMENT).select(
        KEY, patched.alias("patched_record")
    )
