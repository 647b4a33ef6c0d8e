"""The daily pipeline that updates the stored tables from downloaded archives.

Each stage records its inputs and is skipped if they are unchanged, so an interrupted run resumes
after the last completed stage.
"""

from collections.abc import Collection

from studymirror.plans.load import build_snapshot
from studymirror.plans.mirror import Mirror
from studymirror.plans.reporting import LOG
from studymirror.plans.sync import apply_change_set, diff_snapshot
from studymirror.sources.archives import list_archives
from studymirror.sources.snapshots import read_snapshot
from studymirror.sources.tables import fingerprint

STAGES = ("build", "diff", "apply")


def run_stages(
    mirror: Mirror,
    archive_dir: str,
    stages: Collection[str] = STAGES,
    force: bool = False,
) -> list[str]:
    """Run the selected stages (all by default) in order and return those that were not skipped.

    ``force`` runs the build and diff stages even if their inputs are unchanged.
    """
    if unknown := set(stages) - set(STAGES):
        raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
    executed_stages = []
    if "build" in stages and _build(mirror, archive_dir, force):
        executed_stages.append("build")
    if "diff" in stages and _diff(mirror, force):
        executed_stages.append("diff")
    if "apply" in stages and apply_change_set(mirror, mirror.latest_diff()):
        executed_stages.append("apply")
    LOG.info("Stages that had work to do: %s", ", ".join(executed_stages) or "none")
    return executed_stages


def _build(mirror: Mirror, archive_dir: str, force: bool) -> bool:
    input_fingerprint = fingerprint(list_archives(mirror.spark, archive_dir))
    should_run = (
        force
        or mirror.snapshots.latest().properties.get("archives") != input_fingerprint
    )
    if should_run:
        build_snapshot(
            archive_dir, mirror.snapshots, mirror.layout, archives=input_fingerprint
        )
    return should_run


def _diff(mirror: Mirror, force: bool) -> bool:
    snapshot_number = mirror.snapshots.latest().number
    is_new = (
        mirror.change_sets.latest().properties.get("snapshot_number") != snapshot_number
    )
    should_run = force or is_new or mirror.latest_diff_is_stale()
    if should_run:
        diff_snapshot(
            mirror, read_snapshot(mirror.snapshots), snapshot_number=snapshot_number
        )
    return should_run
