"""Extract and validate the version stamps of a download.

The source gives every document in a download the same stamp. Multiple stamps mean that the download
spans two releases, and diffing it against the stored tables would record spurious changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    format_string,
    min_by,
    when,
)

from studymirror.functions.columns import record
from studymirror.functions.documents import (
    build_stamp_patch,
    peek_version_stamp,
    get_version_stamp,
)
from studymirror.functions.json_values import as_text, parse_document
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.schema import DOCUMENT, ENVELOPE, STAMP

# Messages for the three possible results of version validation.
NO_STAMP_MESSAGE = "No versionHolder found in dataset"
ONE_STAMP_MESSAGE = "Single versionHolder found: %s"
MANY_STAMPS_MESSAGE = "Multiple versionHolders found (%d distinct values)"


def version_metadata(
    snapshot: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Return the distinct envelopes, each with its stamp and document count."""
    stamps = _extract_stamps(snapshot, layout)
    return stamps.groupBy(ENVELOPE, STAMP).agg(count("*").alias("documents"))


def summarize_stamps(
    snapshot: DataFrame,
    layout: DocumentLayout = STUDY_LAYOUT,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the version validation result for a snapshot, or for each ``group_by`` group.

    The result has ``ok``, ``message``, the distinct stamp count, and the minimum stamp with its
    envelope. If validation passes, ``envelopes`` lists all distinct envelopes, which avoids a
    second scan during a sync. There are at most three: one without a stamp, and the stamp with and
    without quotes, since ``"7"`` and ``7`` have the same text value.
    """
    per_stamp = (
        _extract_stamps(snapshot, layout, group_by)
        .groupBy(*group_by, STAMP)
        .agg(F.min(ENVELOPE).alias("first"), F.max(ENVELOPE).alias("last"))
    )
    min_envelope = min_by("first", STAMP)
    max_envelope = min_by("last", STAMP)
    unstamped_envelope = F.min(when(col(STAMP).isNull(), col("first")))
    summary = per_stamp.groupBy(*group_by).agg(
        count(STAMP).alias("distinct_versions"),
        F.min(STAMP).alias(STAMP),
        min_envelope.alias(ENVELOPE),
        array_distinct(
            array_compact(array(min_envelope, max_envelope, unstamped_envelope))
        ).alias("envelopes"),
    )
    version_count = col("distinct_versions")
    message = (
        when(version_count == 0, NO_STAMP_MESSAGE)
        .when(version_count == 1, format_string(ONE_STAMP_MESSAGE, STAMP))
        .otherwise(format_string(MANY_STAMPS_MESSAGE, version_count))
    )
    return summary.withColumns({"ok": version_count == 1, "message": message})


def version_gate(
    snapshot: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Return one row indicating whether the snapshot has exactly one distinct stamp."""
    return summarize_stamps(snapshot, layout).select(
        "distinct_versions", STAMP, "ok", "message"
    )


def pick_version(
    versions: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Return one row with the minimum stamp (nulls last) and its envelope, to record in commits."""
    stamp = col(STAMP)
    candidate = record(
        unstamped=stamp.isNull(), **{STAMP: stamp, ENVELOPE: col(ENVELOPE)}
    )
    return (
        versions.withColumn(
            STAMP, as_text(get_version_stamp(parse_document(col(ENVELOPE)), layout))
        )
        .agg(F.min(candidate).alias("picked"))
        .select(f"picked.{STAMP}", f"picked.{ENVELOPE}")
    )


def _extract_stamps(
    snapshot: DataFrame, layout: DocumentLayout, group_by: Sequence[str] = ()
) -> DataFrame:
    stamp = col("stamp")
    raw_stamps = snapshot.select(
        *group_by, peek_version_stamp(col(DOCUMENT), layout).alias("stamp")
    )
    return raw_stamps.select(
        *group_by,
        build_stamp_patch(stamp, layout).alias(ENVELOPE),
        as_text(stamp).alias(STAMP),
    )
