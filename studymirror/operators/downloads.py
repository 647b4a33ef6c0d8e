"""Track changes to studies across a series of full downloads.

After deduplication, a study has one row per download, so a window partitioned by study is bounded
by the number of downloads. Tables with one row per download are bounded by the number of dates;
they are the only ones here that are broadcast or used in unpartitioned windows.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    count,
    count_if,
    inline_outer,
    lag,
    last,
    lead,
    lit,
    md5,
    struct,
    substring,
    when,
)

from studymirror.functions.columns import digest, record, explode_records
from studymirror.functions.documents import (
    get_bucket_prefix,
    core_component,
    derived_component,
    get_version_stamp,
)
from studymirror.functions.json_edits import NormalizationRules, normalize
from studymirror.functions.json_trees import compute_array_digests
from studymirror.functions.json_values import (
    PARSED_COLUMN,
    canonical,
    member,
    with_parsed,
)
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.components import with_components, with_digests
from studymirror.operators.keys import drop_null_keys, deduplicate_by_max_text
from studymirror.operators.versions import summarize_stamps
from studymirror.schema import (
    BUCKET,
    COMPONENT,
    COMPONENTS,
    DOCUMENT,
    DOWNLOAD,
    KEY,
    PAYLOAD,
    STAMP,
    Component,
)
from studymirror.sources.scratch import materialize

PREVIOUS = "previous_download"
NEXT = "next_download"


def download_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ascending download date."""
    return Window.partitionBy(*keys).orderBy(DOWNLOAD)


def with_adjacent_downloads(df: DataFrame, downloads: DataFrame) -> DataFrame:
    """Keep the rows that belong to ``downloads`` and add the previous and next download dates."""
    offsets = {PREVIOUS: lag(DOWNLOAD), NEXT: lead(DOWNLOAD)}
    calendar = downloads.withColumns(
        {name: expr.over(download_window()) for name, expr in offsets.items()}
    )
    return df.join(broadcast(calendar), DOWNLOAD)


def is_in_previous_download(window: WindowSpec) -> Column:
    """Return whether the row's key is also in the immediately preceding download."""
    return coalesce(lag(DOWNLOAD).over(window) == col(PREVIOUS), lit(False))


def is_in_next_download(window: WindowSpec) -> Column:
    """Return whether the row's key is also in the immediately following download."""
    return coalesce(lead(DOWNLOAD).over(window) == col(NEXT), lit(False))


def matches_previous_row(window: WindowSpec, *columns: str) -> Column:
    """Return whether ``columns`` match the previous row in the window (null-safe)."""
    values = struct(*columns)
    return values.eqNullSafe(lag(values).over(window))


def deduplicate_per_download(
    history: DataFrame, prepare: Callable[[DataFrame], DataFrame], **columns: Column
) -> DataFrame:
    """Return one row per download and non-null id, with ``columns`` computed after ``prepare``."""
    return deduplicate_by_max_text(
        history, DOCUMENT, [DOWNLOAD, KEY], prepare, **columns
    )


def get_accepted_downloads(
    history: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Return the date and version stamp of each download that passes version validation."""
    return (
        summarize_stamps(history, layout, [DOWNLOAD])
        .filter("ok")
        .select(DOWNLOAD, STAMP)
    )


def download_guard(
    history: DataFrame,
    max_loss_percent: int = 10,
    layout: DocumentLayout = STUDY_LAYOUT,
) -> DataFrame:
    """Classify each download as no_stamp, mixed_stamps, stale, shrunk or ok.

    Version validation alone accepts stale or truncated downloads, and syncing one would revert
    edits or delete studies in bulk. Each download is compared with its baseline, the latest earlier
    download with exactly one version stamp.
    """

    def get_baseline_value(value: Column, *keys: str) -> Column:
        preceding_window = download_window(*keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return last(when(col("ok"), value), ignorenulls=True).over(preceding_window)

    downloads = materialize(
        summarize_stamps(history, layout, [DOWNLOAD]).withColumn(
            "baseline", get_baseline_value(col(DOWNLOAD))
        )
    )
    study_counts = (
        drop_null_keys(history)
        .select(DOWNLOAD, KEY)
        .distinct()
        .join(broadcast(downloads.select(DOWNLOAD, "ok", "baseline")), DOWNLOAD)
        .withColumn("kept", get_baseline_value(col(DOWNLOAD), KEY) == col("baseline"))
        .groupBy(DOWNLOAD)
        .agg(count("*").alias("studies"), count_if("kept").alias("kept"))
    )
    baseline_count = get_baseline_value(col("studies"))
    lost_count = baseline_count - col("kept")
    verdict = (
        when(col("distinct_versions") == 0, "no_stamp")
        .when(col("distinct_versions") > 1, "mixed_stamps")
        .when(col(STAMP) < get_baseline_value(col(STAMP)), "stale")
        .when(lost_count * 100 > baseline_count * max_loss_percent, "shrunk")
        .otherwise("ok")
    )
    download_stats = downloads.join(study_counts, DOWNLOAD, "left").fillna(
        0, ["studies", "kept"]
    )
    return download_stats.select(
        DOWNLOAD,
        "studies",
        "distinct_versions",
        STAMP,
        lost_count.alias("lost"),
        verdict.alias("verdict"),
    )


def bucket_fingerprints(
    history: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Compute each component's fingerprint per download and bucket, and flag unchanged buckets.

    A fingerprint is a sum of row hashes, so it is order-independent and supports partial
    aggregation at any bucket size. It wraps at 2**63, which takes billions of studies in a bucket.
    """

    def hash_row(component: Component) -> Column:
        md5_hex = md5(concat(KEY, lit("|"), component.column))
        return conv(substring(md5_hex, 1, 8), 16, 10).cast("decimal(20,0)")

    def sum_hashes(component: Component) -> Column:
        return (F.sum(component.digest) % lit(str(2**63)).cast("decimal(20,0)")).cast(
            "long"
        )

    row_hashes = {comp.digest: hash_row(comp) for comp in COMPONENTS}
    aggregates = {"studies": count("*")}
    aggregates.update(
        {f"{comp.name}_fingerprint": sum_hashes(comp) for comp in COMPONENTS}
    )
    buckets = (
        deduplicate_per_download(
            history, partial(with_components, layout=layout), **row_hashes
        )
        .groupBy(DOWNLOAD, get_bucket_prefix(col(KEY), layout).alias(BUCKET))
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    window = download_window(BUCKET)
    is_unchanged = is_in_previous_download(window) & matches_previous_row(
        window, *aggregates
    )
    bucket_history = with_adjacent_downloads(
        buckets, history.select(DOWNLOAD).distinct()
    )
    return bucket_history.select(
        DOWNLOAD, BUCKET, *aggregates, is_unchanged.alias("unchanged")
    )


def study_version_history(
    history: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Build an SCD Type 2 history with one row per study, component and version.

    A version spans consecutive accepted downloads that contain the study with the same payload.
    ``valid_from`` is inclusive and ``valid_to`` is exclusive.
    """
    study_window = download_window(KEY)
    component_window = download_window(KEY, COMPONENT)

    def mark_boundaries(component: Component) -> Column:
        matches_next = col(component.digest).eqNullSafe(
            lead(component.digest).over(study_window)
        )
        is_start = ~(
            is_in_previous_download(study_window)
            & matches_previous_row(study_window, component.digest)
        )
        return record(
            component=lit(component.name),
            payload=when(is_start, col(component.column)),
            starts=is_start,
            ends=~(is_in_next_download(study_window) & matches_next),
        ).alias(component.name)

    payloads = {comp.column: col(comp.column) for comp in COMPONENTS}
    components = deduplicate_per_download(
        history, partial(with_components, layout=layout), **payloads
    )
    boundaries = (
        with_digests(
            with_adjacent_downloads(components, get_accepted_downloads(history, layout))
        )
        .select(KEY, DOWNLOAD, NEXT, STAMP, *map(mark_boundaries, COMPONENTS))
        .select(
            KEY,
            DOWNLOAD,
            NEXT,
            STAMP,
            explode_records(col(comp.name) for comp in COMPONENTS),
        )
        .filter(col("starts") | col("ends"))
    )
    version_number = count_if("starts").over(component_window).cast("int")
    valid_to = when(col("ends"), col(NEXT)).otherwise(lead(NEXT).over(component_window))
    versions = boundaries.withColumns(
        {"version_number": version_number, "valid_to": valid_to}
    ).filter("starts")
    valid_from = col(DOWNLOAD).alias("valid_from")
    return versions.select(
        KEY, COMPONENT, "version_number", valid_from, "valid_to", STAMP, PAYLOAD
    )


def normalization_savings(
    history: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Count the studies in each download by how they differ from the previous accepted download.

    A study is either identical or differs in JSON formatting, version stamp, array order or content.
    """
    document = col(PARSED_COLUMN)
    derived_section = member(document, layout.derived_member)
    digest_inputs = {
        "raw": col(DOCUMENT),
        "core": core_component(document, layout),
        "unsorted": normalize(
            derived_section, NormalizationRules.of(ignored=[layout.stamp_path])
        ),
        "stamp": canonical(get_version_stamp(document, layout)),
        "derived": derived_component(document, layout),
    }
    parse = partial(with_parsed, text_column=DOCUMENT)
    digests = deduplicate_per_download(
        history, parse, **{name: digest(expr) for name, expr in digest_inputs.items()}
    )
    digests = with_adjacent_downloads(digests, get_accepted_downloads(history, layout))
    window = download_window(KEY)
    diff_type = (
        when(matches_previous_row(window, "raw"), "identical")
        .when(matches_previous_row(window, "core", "unsorted", "stamp"), "layout_only")
        .when(matches_previous_row(window, "core", "unsorted"), "stamp_only")
        .when(matches_previous_row(window, "core", "derived"), "order_only")
        .otherwise("real")
    )
    return (
        digests.withColumns(
            {"paired": is_in_previous_download(window), "difference": diff_type}
        )
        .filter("paired")
        .groupBy(DOWNLOAD, "difference")
        .agg(count("*").alias("studies"))
    )


def unordered_array_discovery(
    history: DataFrame, layout: DocumentLayout = STUDY_LAYOUT
) -> DataFrame:
    """Count order-only changes and content changes between downloads for each array path.

    Frequently reordered paths should be added to the layout's unordered arrays.
    """
    documents = deduplicate_per_download(
        history, lambda df: df, arrays=compute_array_digests(col(DOCUMENT))
    )
    documents = with_adjacent_downloads(
        documents, get_accepted_downloads(history, layout)
    )
    arrays = documents.repartition(KEY).select(
        KEY, DOWNLOAD, PREVIOUS, inline_outer("arrays")
    )
    window = download_window(KEY, "path")
    comparisons = arrays.select(
        "path",
        is_in_previous_download(window).alias("paired"),
        matches_previous_row(window, "sequence").alias("same_order"),
        matches_previous_row(window, "contents").alias("same_elements"),
    )
    return (
        comparisons.filter(col("paired") & col("path").isNotNull())
        .groupBy("path")
        .agg(
            count("*").alias("compared"),
            count_if(col("same_elements") & ~col("same_order")).alias("reordered"),
            count_if(~col("same_elements")).alias("altered"),
        )
    )
