"""Column names and table schemas shared by all jobs."""

from dataclasses import dataclass

KEY = "nct_id"
DOCUMENT = "study_record"
BUCKET = "bucket"
STAMP = "version_holder"
ENVELOPE = "version_holder_json"
OPERATION = "operation_type"
COLUMNS_TO_UPDATE = "columns_to_update"
COMPONENT = "component"
PAYLOAD = "payload"
DOWNLOAD = "download_date"
CHANGE_ID = "change_id"
CHANGED_AT = "changed_at"

INSERT = "INSERT"
UPDATE = "UPDATE"
UPSERT = "UPSERT"
DELETE = "DELETE"


@dataclass(frozen=True)
class Component:
    """A part of a document that is compared independently and stored in its own table."""

    name: str
    column: str
    table: str

    @property
    def changed(self) -> str:
        """Name of the flag column indicating that this component differs from the stored one."""
        return f"{self.name}_changed"

    @property
    def digest(self) -> str:
        """Name of the digest column used to compare this component's payload."""
        return f"{self.name}_digest"

    @property
    def held(self) -> str:
        """Name of the flag column indicating that the study exists in this component's table."""
        return f"{self.name}_held"

    @property
    def version(self) -> str:
        """Name of the column with the version of the download that last wrote this component."""
        return f"{self.name}_version"


CORE = Component("core", "core_study_record", "studies_core")
DERIVED = Component("derived", "derived_section_norm_json", "studies_derived")
COMPONENTS = (CORE, DERIVED)

SNAPSHOT_SCHEMA = "nct_id string, study_record string"
HISTORY_SCHEMA = "download_date date, nct_id string, study_record string"
UPSERTS_SCHEMA = (
    "nct_id string, core_study_record string, derived_section_norm_json string, "
    "version_holder_json string, operation_type string, core_changed boolean, "
    "derived_changed boolean, columns_to_update array<string>"
)
DELETIONS_SCHEMA = (
    "nct_id string, operation_type string, columns_to_update array<string>"
)
VERSIONS_SCHEMA = "version_holder_json string"
CHANGE_LOG_SCHEMA = (
    "change_id bigint, nct_id string, version_holder string, operation_type string, "
    "columns_to_update array<string>, core_study_record string, "
    "derived_section_norm_json string, changed_at timestamp_ntz, received_at timestamp_ntz"
)

# Column types of the CSV files included in a download.
SHEET_TYPES = {
    "nct_id": "string",
    "brief_title": "string",
    "overall_status": "string",
    "start_date": "string",
    "screened": "bigint",
    "dropout_rate": "double",
    "audited": "boolean",
}

# Schemas of the tables in a data directory, each stored as <name>.parquet.
TABLE_SCHEMAS = {
    "study_archives": "archive_name string, archive_bytes binary",
    "study_files": "file_path string, content string",
    "study_csv_files": "file_name string, content string",
    "study_snapshot": SNAPSHOT_SCHEMA,
    "studies_core": "nct_id string, core_study_record string",
    "studies_derived": "nct_id string, derived_section_norm_json string",
    "pending_upserts": UPSERTS_SCHEMA,
    "pending_deletions": DELETIONS_SCHEMA,
    "pending_versions": VERSIONS_SCHEMA,
    "snapshot_history": HISTORY_SCHEMA,
    "change_log": CHANGE_LOG_SCHEMA,
}
