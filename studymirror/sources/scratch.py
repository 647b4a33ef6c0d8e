"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from studymirror.errors import MissingInputError
from studymirror.runtime import session_settings
from studymirror.sources.filesystem import Location
from studymirror.sources.tables import write_table

SCRATCH_SETTING = "spark.checkpoint.dir"
# Shuffle files are not needed once a table is written, so remove them to free executor disk space.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path accessible to all executors."""
    return f"{_scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to ``path`` or scratch space, so they are computed once and survive executor loss.

    Unlike a checkpoint, a written table gives Spark accurate size statistics and column pruning.
    """
    return write_table(rows, path or scratch_folder(rows.sparkSession, "table"))


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a scratch folder that is deleted on exit."""
    return Location(spark, _scratch_root(spark)).temporary_child()


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large intermediate result and delete it on exit."""
    with temporary_folder(rows.sparkSession) as folder:
        yield write_table(rows, folder)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes job steps as temporary tables, all deleted on exit.

    Shuffle files are removed after each step, so their peak disk usage is that of the largest step.
    """
    with session_settings(spark, SHUFFLE_CLEANUP_SETTINGS), ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary_table(rows))


@contextmanager
def passes() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes an iteration's result, then deletes the previous one."""
    with ExitStack() as stack:

        def materialize_iteration(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(temporary_table(rows))

        yield materialize_iteration


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    if root := spark.conf.get(SCRATCH_SETTING, None) or context.getCheckpointDir():
        return root
    if not context.master.startswith("local"):
        raise MissingInputError(
            f"Set {SCRATCH_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="studymirror-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()
