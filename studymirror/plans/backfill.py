"""Sync a backlog of full downloads, oldest first.

Downloads are computed and written in batches, but each gets the same change set and table versions
as if it were synced individually. A batch's outcomes are persisted before its first commit, so if a
run is interrupted between commits, the next run resumes without recomputing anything.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.functions import col, count_if, lit

from studymirror.functions.columns import record
from studymirror.operators.backlog import (
    STEP,
    build_change_sets,
    join_changed_texts,
    build_table_versions,
    build_backlog_trace,
    filter_change_points,
)
from studymirror.operators.versions import summarize_stamps
from studymirror.plans.mirror import Mirror
from studymirror.plans.reporting import LOG
from studymirror.runtime import run_concurrently, known_input_bytes
from studymirror.schema import (
    COMPONENTS,
    CORE,
    DOCUMENT,
    DOWNLOAD,
    ENVELOPE,
    KEY,
    STAMP,
    Component,
)
from studymirror.sources.change_sets import PART_SCHEMAS
from studymirror.sources.filesystem import Location
from studymirror.sources.scratch import workspace
from studymirror.sources.stored import write_bucketed_by_id

DOWNLOADS_PER_PASS = 16

REPORT_SCHEMA = (
    f"{DOWNLOAD} date, accepted boolean, {STAMP} string, inserts bigint, deletions bigint, "
    "core_upserts bigint, derived_upserts bigint, commits int, total_records bigint"
)


@dataclass
class DownloadOutcome:
    """The changes that one download makes to the mirror, and where they are staged for commit.

    Attributes:
        change_set: The folder of each part of its change set.
        tables: The folder and file properties of each component that it writes.
    """

    download_date: str = ""
    accepted: bool = False
    message: str = ""
    version_holder: str | None = None
    version_holder_json: str | None = None
    inserts: int = 0
    deletions: int = 0
    core_upserts: int = 0
    derived_upserts: int = 0
    total_records: int = 0
    change_set: dict[str, str] = field(default_factory=dict)
    tables: dict[str, tuple[str, Mapping[str, Any]]] = field(default_factory=dict)

    def writes(self, component: Component) -> bool:
        """Return whether the download changes a component's table."""
        upserts = self.core_upserts if component == CORE else self.derived_upserts
        return bool(upserts or self.deletions)


def sync_downloads(
    mirror: Mirror, history: DataFrame, batch_size: int = DOWNLOADS_PER_PASS
) -> None:
    """Sync the downloads in ``history`` that are newer than the mirror's last finished download.

    A download that fails version validation, or that arrives after a newer one has finished, is
    recorded with the rejection reason and changes nothing.
    """
    mirror.create_tables()
    _commit_staged_downloads(mirror)
    reject_late_downloads(mirror, history)
    pending = history.filter(is_pending(mirror))
    # Safe to collect: there is only one row per download date.
    validations = summarize_stamps(pending, mirror.layout, [DOWNLOAD]).collect()
    validations.sort(key=lambda validation: validation[DOWNLOAD])
    for start in range(0, len(validations), batch_size):
        outcomes = _stage_downloads(
            mirror, pending, validations[start : start + batch_size]
        )
        mirror.backlogs.commit({}, outcomes=[asdict(outcome) for outcome in outcomes])
        _commit_staged_downloads(mirror)


def is_pending(mirror: Mirror) -> Column:
    """Return whether a row's download is newer than the mirror's last finished download."""
    watermark = _last_finished_download(mirror)
    return col(DOWNLOAD) > date.fromisoformat(watermark) if watermark else lit(True)


def reject_late_downloads(mirror: Mirror, downloads: DataFrame) -> None:
    """Record as rejected any ``downloads`` that arrived after a newer one was synced."""
    if not (watermark := _last_finished_download(mirror)):
        return
    past_dates = downloads.filter(~is_pending(mirror)).select(DOWNLOAD)
    late_dates = past_dates.subtract(
        build_download_report(mirror).select(DOWNLOAD)
    ).collect()
    total_records = mirror.downloads.latest().properties["total_records"]
    for (download_date,) in sorted(late_dates):
        reason = f"Set aside: it arrived after the download of {watermark}"
        outcome = DownloadOutcome(
            download_date.isoformat(), message=reason, total_records=total_records
        )
        mirror.downloads.commit({}, commits=0, finished=watermark, **asdict(outcome))
        LOG.warning("Download of %s: %s", outcome.download_date, reason)


def build_download_report(mirror: Mirror, with_reason: bool = False) -> DataFrame:
    """Return one row per finished download, with its acceptance status and change counts."""
    schema = f"{REPORT_SCHEMA}, message string" if with_reason else REPORT_SCHEMA
    return mirror.downloads.history_table(schema).drop("commit_number")


def _last_finished_download(mirror: Mirror) -> str:
    properties = mirror.downloads.latest().properties
    return properties.get("finished") or properties.get(DOWNLOAD, "")


def _stage_downloads(
    mirror: Mirror, history: DataFrame, validations: Sequence[Row]
) -> list[DownloadOutcome]:
    """Write the changes for a batch of downloads without committing them."""
    if accepted := [validation for validation in validations if validation["ok"]]:
        step_outcomes = iter(_write_steps(mirror, history, accepted))
    else:
        step_outcomes = iter(
            [DownloadOutcome(total_records=mirror.tables[CORE].rows().count())]
        )

    outcomes = [next(step_outcomes)]
    for validation in validations:
        if validation["ok"]:
            outcome = next(step_outcomes)
            outcome.version_holder, outcome.version_holder_json = (
                validation[STAMP],
                validation[ENVELOPE],
            )
        else:
            outcome = DownloadOutcome(total_records=outcomes[-1].total_records)
        outcome.download_date = validation[DOWNLOAD].isoformat()
        outcome.accepted, outcome.message = validation["ok"], validation["message"]
        outcomes.append(outcome)
    return outcomes[1:]


def _write_steps(
    mirror: Mirror, history: DataFrame, accepted: Sequence[Row]
) -> list[DownloadOutcome]:
    """Write the change sets and table versions of accepted downloads, partitioned by step.

    Returns an outcome for the initial state, followed by the counts and folders of each step.
    """
    spark = mirror.spark
    steps = _build_steps_table(mirror.spark, accepted)
    change_set_folders = mirror.change_sets.new_folders(*PART_SCHEMAS)
    table_folders = {
        component: table.new_folder() for component, table in mirror.tables.items()
    }
    accepted_df = history.filter(
        col(DOWNLOAD).isin([validation[DOWNLOAD] for validation in accepted])
    )

    def write_versions(component: Component) -> None:
        table = mirror.tables[component]
        if changed_steps := [
            step for step, outcome in enumerate(outcomes) if outcome.writes(component)
        ]:
            num_buckets = table.bucket_count(known_input_bytes(changed_df))
            versions_df = build_table_versions(
                trace, changed_df, table.rows(), component, changed_steps, num_buckets
            )
            file_properties = write_bucketed_by_id(
                versions_df, table_folders[component], num_buckets, STEP
            )
            for step in changed_steps:
                outcomes[step].tables[component.name] = (
                    _ensure_step_partition(spark, table_folders[component], step),
                    file_properties,
                )

    # Observe counts while computing the full trace, so only its change points need materializing.
    observation = Observation()
    full_trace = build_backlog_trace(accepted_df, steps, *mirror.rows(), mirror.layout)
    observed_trace = full_trace.observe(
        observation, *map(_step_totals, range(len(accepted) + 1))
    )

    with workspace(spark) as checkpoint:
        trace, _ = run_concurrently(
            spark,
            partial(checkpoint, filter_change_points(observed_trace, len(accepted))),
            partial(
                mirror.set_aside,
                {"download": accepted_df.select(KEY, DOCUMENT, DOWNLOAD)},
            ),
        )
        outcomes = _build_step_outcomes(observation.get, len(accepted))
        changed_df = checkpoint(join_changed_texts(trace, accepted_df, mirror.layout))
        change_set_writes = (
            partial(df.write.parquet, change_set_folders[name], partitionBy=STEP)
            for name, df in build_change_sets(
                trace, changed_df, steps, len(accepted)
            ).items()
        )
        run_concurrently(
            spark, *change_set_writes, *(partial(write_versions, c) for c in COMPONENTS)
        )

    for step, outcome in enumerate(outcomes[1:], start=1):
        for name, folder in change_set_folders.items():
            outcome.change_set[name] = _ensure_step_partition(spark, folder, step)
    return outcomes


def _build_steps_table(spark: SparkSession, accepted: Sequence[Row]) -> DataFrame:
    columns = {
        name: [row[name] for row in accepted] for name in (DOWNLOAD, STAMP, "envelopes")
    }
    return spark.createDataFrame(
        pa.table({STEP: range(1, len(accepted) + 1), **columns})
    )


def _step_totals(step: int) -> Column:
    """Build a trace aggregate, named after ``step``, with its ``DownloadOutcome`` counts."""
    in_step = col(STEP) == step
    return record(
        total_records=count_if(in_step),
        inserts=count_if(in_step & ~col("is_stored")),
        **{f"{c.name}_upserts": count_if(in_step & col(c.changed)) for c in COMPONENTS},
    ).alias(f"{STEP}_{step}")


def _build_step_outcomes(
    totals: Mapping[str, Row], last_step: int
) -> list[DownloadOutcome]:
    outcomes = [
        DownloadOutcome(**totals[f"{STEP}_{step}"].asDict())
        for step in range(last_step + 1)
    ]
    for previous, current in pairwise(outcomes):
        current.deletions = (
            previous.total_records + current.inserts - current.total_records
        )
    return outcomes


def _ensure_step_partition(spark: SparkSession, folder: str, step: int) -> str:
    """Return a step's partition folder, creating it if the step wrote no rows."""
    partition = f"{folder}/{STEP}={step}"
    Location(spark, partition).make_folder()
    return partition


def _commit_staged_downloads(mirror: Mirror) -> None:
    """Apply the outstanding commits of the last staged batch, in order."""
    watermark = _last_finished_download(mirror)
    for outcome_fields in mirror.backlogs.latest().properties.get("outcomes", []):
        outcome = DownloadOutcome(**outcome_fields)
        if outcome.download_date > watermark:
            _commit_download(mirror, outcome)
            mirror.downloads.commit({}, commits=len(outcome.tables), **outcome_fields)
            LOG.info("Download of %s: %s", outcome.download_date, outcome.message)


def _commit_download(mirror: Mirror, outcome: DownloadOutcome) -> None:
    if outcome.accepted and mirror.change_sets.latest().folders != outcome.change_set:
        mirror.change_sets.commit(
            outcome.change_set, version_holder=outcome.version_holder
        )
    for component, table in mirror.tables.items():
        if (
            outcome.writes(component)
            and table.last_change_set() != outcome.change_set["upserts"]
        ):
            folder, file_properties = outcome.tables[component.name]
            table.commit(
                folder,
                change_set=outcome.change_set["upserts"],
                version_holder=outcome.version_holder,
                version_holder_json=outcome.version_holder_json,
                tables_updated=json.dumps([component.table]),
                **file_properties,
            )
