"""Expressions for layout-defined document parts: key, version stamp, core and derived component."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_substr, when

from studymirror.functions.json_edits import NormalizationRules, nest_at_path, normalize
from studymirror.functions.json_values import (
    canonical,
    distinct_member_values,
    member,
    peek_path,
)
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.schema import CORE, Component

OTHER_BUCKET = "other"


def core_component(document: Column, layout: DocumentLayout = STUDY_LAYOUT) -> Column:
    """Return the canonical JSON of a parsed document, excluding its derived section."""
    return normalize(document, NormalizationRules.of(ignored=[layout.derived_member]))


def derived_component(
    document: Column, layout: DocumentLayout = STUDY_LAYOUT
) -> Column:
    """Return the derived section under its original key, normalized to be stable across downloads.

    Removes the version stamp, sorts the unordered arrays and drops JSON-null fields from those
    arrays' parent objects, where the source uses null and missing fields interchangeably.
    """
    parent_paths = {
        path.rpartition(".")[0] for path in layout.unordered_arrays if "." in path
    }
    rules = NormalizationRules.of(
        [layout.stamp_path], layout.unordered_arrays, parent_paths
    )
    section = normalize(member(document, layout.derived_member), rules)
    return when(document.isNotNull(), nest_at_path(layout.derived_member, section))


def extract_component_text(
    document: Column, component: Component, layout: DocumentLayout = STUDY_LAYOUT
) -> Column:
    """Extract the JSON payload for ``component``'s table from a parsed document."""
    extract = core_component if component == CORE else derived_component
    return extract(document, layout)


def get_derived_value(
    document: Column | str, path: str, layout: DocumentLayout = STUDY_LAYOUT
) -> Column:
    """Return the variant at ``path``, relative to a parsed document's derived section."""
    return member(document, f"{layout.derived_member}.{path}")


def get_version_stamp(
    document: Column | str, layout: DocumentLayout = STUDY_LAYOUT
) -> Column:
    """Return the version stamp of a parsed document as a variant."""
    return member(document, layout.full_stamp_path)


def peek_version_stamp(
    json_text: Column, layout: DocumentLayout = STUDY_LAYOUT
) -> Column:
    """Return the version stamp as a variant, from JSON that does not otherwise need parsing."""
    return peek_path(json_text, layout.full_stamp_path)


def build_stamp_patch(
    version_stamp: Column, layout: DocumentLayout = STUDY_LAYOUT
) -> Column:
    """Build a JSON merge patch that restores the version stamp at its original path."""
    return nest_at_path(layout.full_stamp_path, canonical(version_stamp))


def codes(
    document: Column | str, array_path: str, layout: DocumentLayout = STUDY_LAYOUT
) -> Column:
    """Return the distinct codes in one of a parsed document's unordered arrays."""
    array = get_derived_value(document, array_path, layout)
    return distinct_member_values(array, layout.unordered_arrays[array_path])


def get_bucket_prefix(name: Column, layout: DocumentLayout = STUDY_LAYOUT) -> Column:
    """Return the bucket prefix of a key or file name, or ``other`` if none matches."""
    prefix = regexp_substr(name, lit(rf"\A(?:{layout.bucket_pattern})"))
    return coalesce(prefix, lit(OTHER_BUCKET))
