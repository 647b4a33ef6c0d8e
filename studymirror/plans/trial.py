"""Set up trial runs of jobs without modifying the tables in the data directory."""

from pyspark.sql import SparkSession

from studymirror.plans.mirror import Mirror
from studymirror.schema import CORE, DERIVED
from studymirror.sources.change_sets import PART_SCHEMAS, ChangeSet
from studymirror.sources.scratch import scratch_folder
from studymirror.sources.tables import get_table_path


def create_empty_mirror(spark: SparkSession) -> Mirror:
    """Create a mirror with no stored tables in a scratch directory."""
    return Mirror(spark, scratch_folder(spark, "mirror"))


def create_mirror_copy(spark: SparkSession, data_dir: str) -> Mirror:
    """Create a scratch mirror initialized from the stored tables in ``data_dir``."""
    core_path, derived_path = (
        get_table_path(data_dir, part.table) for part in (CORE, DERIVED)
    )
    return create_empty_mirror(spark).adopt(core_path, derived_path)


def load_pending_change_set(spark: SparkSession, data_dir: str) -> ChangeSet:
    """Load the change set from the three ``pending_`` tables in ``data_dir``."""
    paths = {part: get_table_path(data_dir, f"pending_{part}") for part in PART_SCHEMAS}
    return ChangeSet(spark, paths)
