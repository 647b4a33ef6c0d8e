"""Assertions on the state of a mirror after syncing a full series of downloads."""

from studymirror.plans.backfill import build_download_report
from tests.brute_force import downloads
from tests.support.tables import assert_same_rows

STUDY_COLUMNS = "nct_id core_study_record derived_section_norm_json core_version derived_version".split()


def assert_fully_synced(mirror, tables):
    expected_report = list(downloads.backfill_downloads(tables))
    assert_same_rows(build_download_report(mirror), expected_report)
    assert_same_rows(
        mirror.studies().select(*STUDY_COLUMNS), downloads.synced_studies(tables)
    )
    assert mirror.change_sets.latest().number == len(downloads.accepted(tables))
    assert mirror.provenance().count() == sum(row[7] for row in expected_report)
