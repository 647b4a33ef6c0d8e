"""Command-line interface. See ``python -m studymirror --help``."""

import argparse
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from studymirror.errors import MirrorError, MissingInputError
from studymirror.layout import STUDY_LAYOUT, DocumentLayout
from studymirror.operators.components import reassemble_documents
from studymirror.operators.reports import table_stats
from studymirror.plans import backfill, load, maintenance, recovery, stages, sync
from studymirror.plans.mirror import Mirror
from studymirror.plans.reporting import LOG
from studymirror.queries import catalog
from studymirror.runtime import build_session
from studymirror.schema import (
    CHANGE_LOG_SCHEMA,
    COMPONENTS,
    HISTORY_SCHEMA,
    SNAPSHOT_SCHEMA,
    STAMP,
    TABLE_SCHEMAS,
)
from studymirror.sources.change_sets import PART_SCHEMAS, ChangeSet
from studymirror.sources.csv_files import csv_to_parquet
from studymirror.sources.json_files import (
    read_json_folder,
    read_json_lines,
    write_json_lines,
)
from studymirror.sources.tables import read_validated_parquet
from studymirror.sources.versioned import NO_COMMIT, VersionedFolder
from studymirror.streaming import detect, downloads, ingest, monitors, replica
from studymirror.streaming.runner import read_parquet_stream

Handler = Callable[[SparkSession, Namespace], None]

COMMANDS: dict[str, tuple[Handler, Sequence[str]]] = {}


def command(name: str, *arguments: str) -> Callable[[Handler], Handler]:
    """Register a subcommand that accepts the given arguments, as defined in ``ARGUMENTS``."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = (handler, arguments)
        return handler

    return register


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a (name, value) tuple."""
    name, value = text.split("=", 1)
    return name, value


_KEY_VALUE_OPTIONS = {
    "action": "append",
    "default": [],
    "type": assignment,
    "metavar": "NAME=VALUE",
}

ARGUMENTS: dict[str, dict[str, Any]] = {
    "mirror": {"help": "folder of the mirror"},
    "archives": {"help": "folder with the zip archives of one download"},
    "snapshot": {"help": "Parquet table of nct_id and study_record"},
    "history": {"help": "Parquet table of download_date, nct_id and study_record"},
    "core": {"help": "Parquet table of nct_id and core_study_record"},
    "derived": {"help": "Parquet table of nct_id and derived_section_norm_json"},
    "core_table": {"help": "catalog name of the core table"},
    "derived_table": {"help": "catalog name of the derived table"},
    "source": {"help": "file or folder to read"},
    "inbox": {"help": "folder in which new files arrive"},
    "notices": {"help": "folder in which lists of finished files arrive"},
    "output": {"help": "folder to write"},
    "horizon": {
        "type": datetime.fromisoformat,
        "help": "earliest moment to keep, in ISO 8601",
    },
    "name": {
        "choices": catalog(),
        "metavar": "name",
        "help": "a name that 'queries' lists",
    },
    "data_dir": {"help": "folder of <table>.parquet files"},
    "--stage": {
        "action": "append",
        "choices": stages.STAGES,
        "help": "run only this stage",
    },
    "--force": {
        "action": "store_true",
        "help": "run stages even if their input is unchanged",
    },
    "--json-lines": {
        "action": "store_true",
        "help": "the snapshot is JSON lines, not Parquet",
    },
    "--json-files": {
        "action": "store_true",
        "help": "the snapshot is a folder of JSON files",
    },
    "--without": {
        "help": "Parquet table of file_path to leave out, as a failed build lists them"
    },
    "--type": {
        **_KEY_VALUE_OPTIONS,
        "help": "the Spark type of a column, instead of the inferred one",
    },
    "--change-set": {
        "nargs": 3,
        "metavar": ("UPSERTS", "DELETIONS", "VERSIONS"),
        "help": "apply these Parquet tables instead of the mirror's latest diff",
    },
    "--provider": {
        "default": "iceberg",
        "help": "format of a table that has to be created",
    },
    "--reversible": {
        "action": "store_true",
        "help": "first save what 'rollback' needs",
    },
    "--stamp": {"help": "version stamp to put in; by default the last one synced"},
    "--every": {
        "help": "keep running, with a batch at this interval, such as '5 minutes'"
    },
    "--set": {
        **_KEY_VALUE_OPTIONS,
        "help": "an argument of the query; lists and patches as JSON",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}


@command("run", "mirror", "archives", "--stage", "--force")
def _run(spark: SparkSession, args: Namespace) -> None:
    """Build a snapshot from zip archives, diff it and apply the changes."""
    stages.run_stages(
        _open_mirror(spark, args),
        args.archives,
        args.stage or stages.STAGES,
        args.force,
    )


@command("gate", "snapshot", "--json-lines", "--json-files")
def _gate(spark: SparkSession, args: Namespace) -> None:
    """Validate that a snapshot has exactly one version stamp."""
    print(
        sync.require_single_version(_read_snapshot(spark, args), args.layout)["message"]
    )


@command("diff", "mirror", "snapshot", "--json-lines", "--json-files")
def _diff(spark: SparkSession, args: Namespace) -> None:
    """Write the change set between a full snapshot and the stored tables."""
    sync.diff_snapshot(_open_mirror(spark, args), _read_snapshot(spark, args))


@command("apply", "mirror", "--change-set", "--reversible")
def _apply(spark: SparkSession, args: Namespace) -> None:
    """Merge a saved change set into the stored tables."""
    mirror = _open_mirror(spark, args)
    if args.change_set:
        for schema, path in zip(PART_SCHEMAS.values(), args.change_set):
            read_validated_parquet(spark, schema, path)
        change_set = ChangeSet(spark, dict(zip(PART_SCHEMAS, args.change_set)))
    else:
        change_set = mirror.latest_diff()
    apply_changes = (
        recovery.apply_reversibly if args.reversible else sync.apply_change_set
    )
    apply_changes(mirror, change_set)


@command("sync", "mirror", "snapshot", "--json-lines", "--json-files")
def _sync(spark: SparkSession, args: Namespace) -> None:
    """Diff a full snapshot and apply the changes."""
    sync.sync_snapshot(_open_mirror(spark, args), _read_snapshot(spark, args))


@command("backfill", "mirror", "history")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Sync a backlog of full downloads in date order."""
    backfill.sync_downloads(
        _open_mirror(spark, args),
        read_validated_parquet(spark, HISTORY_SCHEMA, args.history),
    )


@command("adopt", "mirror", "core", "derived")
def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a mirror from two existing tables, without copying or modifying them."""
    for component, path in zip(COMPONENTS, (args.core, args.derived)):
        read_validated_parquet(spark, TABLE_SCHEMAS[component.table], path)
    _open_mirror(spark, args).adopt(args.core, args.derived)


@command("attach", "mirror", "core_table", "derived_table", "--provider")
def _attach(spark: SparkSession, args: Namespace) -> None:
    """Initialize a mirror backed by two catalog tables that support MERGE INTO."""
    _open_mirror(spark, args).attach(args.core_table, args.derived_table, args.provider)


@command("register", "mirror", "core_table", "derived_table")
def _register(spark: SparkSession, args: Namespace) -> None:
    """Register a mirror's two Parquet tables in the catalog and keep the entries up to date."""
    _open_mirror(spark, args).register(args.core_table, args.derived_table)


@command("rollback", "mirror")
def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Undo the last 'apply --reversible'."""
    restored = recovery.roll_back(_open_existing_mirror(spark, args))
    print(
        "Restored:", ", ".join(component.table for component in restored) or "nothing"
    )


@command("status", "mirror")
def _status(spark: SparkSession, args: Namespace) -> None:
    """Show the locations, sizes and latest versions of the stored tables."""
    mirror = _open_existing_mirror(spark, args)
    for component, table in mirror.tables.items():
        print(f"{component.table}:", *table.versions.current_folders())
    table_stats(*mirror.rows()).show()
    mirror.provenance().orderBy("commit_number", ascending=False).show(truncate=False)


@command("superseded", "mirror")
def _superseded(spark: SparkSession, args: Namespace) -> None:
    """List the folders of old table versions and snapshots, which are safe to remove."""
    mirror = _open_existing_mirror(spark, args)
    for dataset in (
        mirror.snapshots,
        *(table.versions for table in mirror.tables.values()),
    ):
        for folder in dataset.superseded_folders():
            print(folder)


@command("export", "mirror", "output", "--stamp")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the stored studies as complete documents in JSON Lines format."""
    mirror = _open_existing_mirror(spark, args)
    version_stamp = args.stamp or mirror.change_sets.latest().properties.get(STAMP)
    if version_stamp is None:
        raise MissingInputError("The mirror has not been synced yet; give --stamp")
    write_json_lines(
        reassemble_documents(*mirror.rows(), version_stamp, args.layout), args.output
    )


@command("renormalize", "mirror")
def _renormalize(spark: SparkSession, args: Namespace) -> None:
    """Rewrite stored JSON payloads that are not normalized."""
    print(
        "Rewritten texts:",
        maintenance.renormalize(_open_existing_mirror(spark, args)).count(),
    )


@command("compact", "mirror")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the stored tables into evenly sized files with disjoint id ranges."""
    for table in _open_existing_mirror(spark, args).tables.values():
        maintenance.compact(table)


@command("expire-log", "source", "output", "horizon")
def _expire_log(spark: SparkSession, args: Namespace) -> None:
    """Expire change-log rows not needed to reconstruct state from the retention horizon onward."""
    change_log = read_validated_parquet(spark, CHANGE_LOG_SCHEMA, args.source)
    commit = maintenance.expire_change_log(
        change_log, VersionedFolder(spark, args.output), args.horizon
    )
    print(*commit.folders.values())


@command("build-files", "source", "output", "--without")
def _build_files(spark: SparkSession, args: Namespace) -> None:
    """Build a snapshot from an extracted download. If any files are malformed, fail and list them."""
    excluded = (
        read_validated_parquet(spark, "file_path string", args.without)
        if args.without
        else None
    )
    snapshots = VersionedFolder(spark, args.output)
    commit = load.build_snapshot_from_files(
        args.source, snapshots, args.layout, excluded
    )
    print(*commit.folders.values())


@command("load-files", "source", "output")
def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Load valid JSON files from a directory tree and quarantine the invalid ones."""
    commit = load.load_valid_records(
        args.source, VersionedFolder(spark, args.output), args.layout
    )
    for part, folder in commit.folders.items():
        print(f"{part}: {folder}")


@command("csv", "source", "output", "--type")
def _csv(spark: SparkSession, args: Namespace) -> None:
    """Convert CSV files with a header into one typed Parquet table."""
    csv_to_parquet(spark, args.source, args.output, dict(args.type))


@command("stream-files", "source", "notices", "output", "--every")
def _stream_files(spark: SparkSession, args: Namespace) -> None:
    """Load and split JSON files as file notifications arrive."""
    files = ingest.stream_notified_files(spark, args.source, args.notices)
    ingest.start_ingest(files, args.output, args.layout, args.every).awaitTermination()


@command("stream-downloads", "mirror", "inbox", "--every")
def _stream_downloads(spark: SparkSession, args: Namespace) -> None:
    """Sync full downloads as their notifications arrive."""
    mirror = _open_mirror(spark, args)
    downloads.start_download_sync(
        mirror, args.inbox, every=args.every
    ).awaitTermination()


@command("stream-replica", "inbox", "output", "--every")
def _stream_replica(spark: SparkSession, args: Namespace) -> None:
    """Maintain a replica from a change-log stream."""
    changes = read_parquet_stream(spark, args.inbox, CHANGE_LOG_SCHEMA)
    target = replica.Replica(spark, args.output)
    replica.start_replica(changes, target, args.every).awaitTermination()


@command("stream-detect", "inbox", "output", "--every")
def _stream_detect(spark: SparkSession, args: Namespace) -> None:
    """Emit inserts and updates from a document stream."""
    documents = read_parquet_stream(
        spark, args.inbox, HISTORY_SCHEMA, files_per_batch=None
    )
    detector = detect.ChangeDetector(spark, args.output, args.layout)
    detect.start_change_detection(documents, detector, args.every).awaitTermination()


@command("stream-counts", "inbox", "output", "--every")
def _stream_counts(spark: SparkSession, args: Namespace) -> None:
    """Count incoming change-log rows by day and change pattern."""
    changes = read_parquet_stream(spark, args.inbox, CHANGE_LOG_SCHEMA)
    monitors.start_change_counts(changes, args.output, args.every).awaitTermination()


@command("stream-versions", "inbox", "output", "--every")
def _stream_versions(spark: SparkSession, args: Namespace) -> None:
    """Monitor incoming documents for downloads with inconsistent version stamps."""
    documents = read_parquet_stream(spark, args.inbox, HISTORY_SCHEMA)
    monitors.start_version_monitor(
        documents, args.output, args.layout, args.every
    ).awaitTermination()


@command("query", "name", "data_dir", "--set", "--output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a data folder."""
    query = catalog()[args.name]
    options = {
        name: _parse_query_argument(query, name, text) for name, text in args.set
    }
    result = query(spark, args.data_dir, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on ``MirrorError``."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in catalog().items():
            optional_args = (f"[{argument}]" for argument in _get_query_defaults(query))
            print(f"{name:29}", query.__doc__.splitlines()[0], *optional_args)
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    LOG.setLevel(logging.INFO)
    handler, _ = COMMANDS[args.command]
    try:
        handler(build_session(args.master, dict(args.conf)), args)
    except MirrorError as error:
        print(f"studymirror: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studymirror")
    parser.add_argument(
        "--master", help="Spark master; by default what spark-submit gives"
    )
    parser.add_argument("--conf", **_KEY_VALUE_OPTIONS, help="a Spark setting")
    parser.add_argument(
        "--layout",
        type=lambda path: DocumentLayout(**json.loads(Path(path).read_text())),
        default=STUDY_LAYOUT,
        help="JSON file with the fields of a DocumentLayout, for other keyed documents",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    subparsers.add_parser(
        "queries", help="List the named queries and what can be --set in each."
    )
    return parser


def _open_mirror(spark: SparkSession, args: Namespace) -> Mirror:
    return Mirror(spark, args.mirror, args.layout)


def _open_existing_mirror(spark: SparkSession, args: Namespace) -> Mirror:
    mirror = _open_mirror(spark, args)
    if any(table.versions.latest() is NO_COMMIT for table in mirror.tables.values()):
        raise MissingInputError(f"There is no mirror in {args.mirror}")
    return mirror


def _read_snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.json_files:
        return read_json_folder(spark, args.snapshot, args.layout)
    if args.json_lines:
        return read_json_lines(spark, args.snapshot, args.layout)
    return read_validated_parquet(spark, SNAPSHOT_SCHEMA, args.snapshot)


def _get_query_defaults(query: Callable[..., DataFrame]) -> dict[str, Any]:
    """Return a query's parameter defaults by name, excluding the session and data directory."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    return {parameter.name: parameter.default for parameter in parameters}


def _parse_query_argument(query: Callable[..., DataFrame], name: str, text: str) -> Any:
    """Return string and path arguments unchanged; parse numbers, lists and objects as JSON."""
    defaults = _get_query_defaults(query)
    if name not in defaults:
        raise MirrorError(
            f"{query.__name__} takes no {name}; it takes {list(defaults)}"
        )
    if isinstance(defaults[name], str | None):
        return text
    try:
        return json.loads(text)
    except ValueError as error:
        raise MirrorError(f"{name} must be given as JSON: {error}") from error
