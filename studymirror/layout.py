"""JSON paths of a document's key, version stamp and unordered arrays."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class DocumentLayout:
    """The document paths that the jobs interpret. All other content passes through unchanged.

    Paths are dot-separated member names.

    Attributes:
        key_path: Path of the key that identifies a document.
        derived_member: The top-level member that the source frequently recomputes. The rest of the
            document is its core.
        stamp_path: Path of the download's version stamp, relative to ``derived_member``.
        unordered_arrays: Paths of order-insensitive arrays, relative to ``derived_member``, mapped
            to the member used as their sort key.
        bucket_pattern: Regular expression for the key prefix that identifies a bucket.
        key_pattern: Regular expression for a well-formed key.
    """

    key_path: str
    derived_member: str
    stamp_path: str
    unordered_arrays: Mapping[str, str] = field(default_factory=dict)
    bucket_pattern: str = "[A-Za-z0-9]{2}"
    key_pattern: str = ".+"

    @property
    def full_stamp_path(self) -> str:
        """The path of the version stamp from the document root."""
        return f"{self.derived_member}.{self.stamp_path}"


STUDY_LAYOUT = DocumentLayout(
    key_path="protocolSection.identificationModule.nctId",
    derived_member="derivedSection",
    stamp_path="miscInfoModule.versionHolder",
    # The registry's eight browse arrays, each mapped to the code member used as its sort key.
    unordered_arrays={
        "conditionBrowseModule.meshes": "id",
        "conditionBrowseModule.ancestors": "id",
        "conditionBrowseModule.browseLeaves": "id",
        "conditionBrowseModule.browseBranches": "abbrev",
        "interventionBrowseModule.meshes": "id",
        "interventionBrowseModule.ancestors": "id",
        "interventionBrowseModule.browseLeaves": "id",
        "interventionBrowseModule.browseBranches": "abbrev",
    },
    bucket_pattern="NCT[0-9]{4}",
    key_pattern="NCT[0-9]{8}",
)

CONDITION_TERMS_PATH = "conditionBrowseModule.meshes"
CONDITION_BRANCHES_PATH = "conditionBrowseModule.browseBranches"
INTERVENTION_TERMS_PATH = "interventionBrowseModule.meshes"
STATUS_PATH = "protocolSection.statusModule.overallStatus"
