"""Exceptions that abort a job before it publishes any output."""

from pyspark.sql import DataFrame


class MirrorError(Exception):
    """Base class for all errors explicitly raised by this library."""


class VersionError(MirrorError):
    """A snapshot does not have exactly one version stamp."""


class MalformedInputError(MirrorError):
    """Input files do not contain valid JSON documents. ``files`` lists every malformed file."""

    def __init__(self, message: str, files: DataFrame) -> None:
        super().__init__(message)
        self.files = files


class MissingInputError(MirrorError):
    """A required input table or directory does not exist."""


class CommitConflictError(MirrorError):
    """A table was modified concurrently by another writer."""


class VerificationError(MirrorError):
    """Written rows do not match their source data."""
