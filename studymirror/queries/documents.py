"""Queries that read, validate or transform the documents in a single download."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from studymirror.operators import (
    audits,
    browse,
    components,
    documents,
    profile,
    typed,
    versions,
)
from studymirror.sources import json_files
from studymirror.sources.scratch import materialize
from studymirror.sources.tables import read_table

OVERVIEW_PATHS = (
    "hasResults",
    "derivedSection.miscInfoModule",
    "derivedSection.conditionBrowseModule.meshes",
    "protocolSection.identificationModule.briefTitle",
    "protocolSection.statusModule.whyStopped",
    "protocolSection.designModule.enrollmentInfo.count",
    "protocolSection.designModule.phases",
)

# Redact results, sites, the sponsor's study ID and keywords, and flag the document as redacted.
REDACTION_PATCH = {
    "resultsSection": None,
    "hasResults": False,
    "protocolSection": {
        "contactsLocationsModule": None,
        "identificationModule": {"orgStudyIdInfo": None},
        "conditionsModule": {"keywords": ["withheld"]},
    },
    "derivedSection": {"miscInfoModule": {"versionHolder": None, "redacted": True}},
}


def prefix_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ID prefixes in a download's file names."""
    return json_files.prefix_buckets(read_table(spark, data_dir, "study_files"))


def validate_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of strict validation for each downloaded file."""
    return json_files.validate_files(read_table(spark, data_dir, "study_files"))


def version_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the snapshot has exactly one version stamp."""
    return versions.version_gate(_read_snapshot(spark, data_dir))


def version_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot's distinct version envelopes."""
    return versions.version_metadata(_read_snapshot(spark, data_dir))


def snapshot_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null, duplicate and malformed keys in the snapshot."""
    return audits.snapshot_key_audit(_read_snapshot(spark, data_dir))


def split_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into its core and derived components and envelope, with their hashes."""
    return components.split_components(_read_snapshot(spark, data_dir))


def arrays_to_sort(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the browse arrays that need sorting to a long-format table."""
    return materialize(browse.arrays_to_sort(_read_snapshot(spark, data_dir)), output)


def sorted_arrays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the browse arrays in stable sort order to a long-format table."""
    return materialize(browse.sorted_arrays(_read_snapshot(spark, data_dir)), output)


def browse_arrays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's eight sorted browse arrays as columns."""
    return browse.browse_arrays_wide(_read_snapshot(spark, data_dir))


def extract_json_paths(
    spark: SparkSession, data_dir: str, paths: Sequence[str] = OVERVIEW_PATHS
) -> DataFrame:
    """Extract the JSON value, text and array length at the given paths in each document."""
    return documents.extract_paths(_read_snapshot(spark, data_dir), paths)


def patch_documents(
    spark: SparkSession, data_dir: str, patch: Mapping[str, Any] = REDACTION_PATCH
) -> DataFrame:
    """Apply a JSON merge patch to each document. The default patch redacts it for publication."""
    return documents.patch_documents(_read_snapshot(spark, data_dir), patch)


def document_path_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each JSON path and value type in the documents."""
    return profile.profile_paths(_read_snapshot(spark, data_dir))


def approx_path_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values at each JSON path."""
    return profile.estimate_path_cardinality(_read_snapshot(spark, data_dir))


def typed_nested_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the snapshot as typed, nested columns, using a schema inferred from all documents."""
    snapshot = _read_snapshot(spark, data_dir)
    return materialize(
        typed.parse_typed_documents(snapshot, typed.infer_schema(snapshot)), output
    )


def _read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "study_snapshot")
