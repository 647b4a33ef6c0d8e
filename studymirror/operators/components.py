"""Split documents into components for comparison and storage, and reassemble them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, md5, when

from studymirror.functions.columns import digest, evaluate_once
from studymirror.functions.documents import (
    extract_component_text,
    build_stamp_patch,
    get_version_stamp,
)
from studymirror.functions.json_edits import merge_patch, set_members
from studymirror.functions.json_values import (
    PARSED_COLUMN,
    canonical,
    member,
    members,
    parse_document,
    with_parsed,
)
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.keys import greatest_per_key
from studymirror.operators.skew import with_shuffle_hint
from studymirror.runtime import repartition_small_input
from studymirror.schema import (
    COMPONENTS,
    CORE,
    DERIVED,
    DOCUMENT,
    ENVELOPE,
    KEY,
    PAYLOAD,
    Component,
)


def with_components(
    documents: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Add core, derived and envelope columns, which are null for invalid documents.

    All three are computed from a single parse per row, entirely in the JVM and without a shuffle.
    """
    parsed = col(PARSED_COLUMN)
    text_columns = {
        component.column: extract_component_text(parsed, component, layout)
        for component in COMPONENTS
    }
    text_columns[ENVELOPE] = when(
        parsed.isNotNull(), build_stamp_patch(get_version_stamp(parsed, layout), layout)
    )
    return evaluate_once(with_parsed(documents, DOCUMENT), **text_columns).drop(
        PARSED_COLUMN
    )


def with_digests(components: DataFrame) -> DataFrame:
    """Add the digest of each component's text."""
    return components.withColumns(
        {component.digest: digest(component.column) for component in COMPONENTS}
    )


def split_components(
    snapshot: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Split each snapshot row into core, derived and envelope columns, each with its MD5 hash."""
    return with_components(repartition_small_input(snapshot), layout).select(
        KEY,
        CORE.column,
        DERIVED.column,
        ENVELOPE,
        md5(CORE.column).alias("core_hash"),
        md5(DERIVED.column).alias("derived_hash"),
        md5(ENVELOPE).alias("version_hash"),
    )


def find_unnormalized_documents(
    stored: DataFrame, component: Component, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Find stored documents that are not normalized and return their normalized text as ``payload``."""
    payload_columns = {
        PAYLOAD: extract_component_text(col(PARSED_COLUMN), component, layout)
    }
    normalized = evaluate_once(
        with_parsed(repartition_small_input(stored), component.column),
        **payload_columns
    )
    return normalized.filter(col(PAYLOAD) != col(component.column)).drop(
        PARSED_COLUMN, component.column
    )


def reassemble_documents(
    core: DataFrame,
    derived: DataFrame,
    stamp: str,
    layout: DocumentLayout = STUDY_LAYOUT,
) -> DataFrame:
    """Rebuild full documents from the two stored tables, restoring ``stamp`` as the version stamp.

    Studies without a valid core document are dropped. Studies without a derived section are
    returned with only their core document.
    """
    stamp_patch = stamp
    for field_name in reversed(layout.stamp_path.split(".")):
        stamp_patch = {field_name: stamp_patch}

    deduplicated_core = greatest_per_key(core.select(KEY, CORE.column))
    deduplicated_derived = greatest_per_key(derived.select(KEY, DERIVED.column))
    parsed_components = evaluate_once(
        repartition_small_input(
            deduplicated_core.join(with_shuffle_hint(deduplicated_derived), KEY, "left")
        ),
        core=parse_document(col(CORE.column)),
        section=member(parse_document(col(DERIVED.column)), layout.derived_member),
    )
    core_document = col("core")
    derived_section = col("section")
    full_document = set_members(
        core_document,
        {layout.derived_member: merge_patch(derived_section, stamp_patch)},
    )
    return (
        parsed_components.filter(core_document.isNotNull())
        .withColumn("has_derived", members(derived_section).isNotNull())
        .withColumn(
            DOCUMENT,
            when(col("has_derived"), full_document).otherwise(canonical(core_document)),
        )
        .select(KEY, DOCUMENT, "has_derived")
    )
