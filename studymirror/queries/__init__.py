"""Named queries over a data directory, for use from the CLI and schedulers.

A data directory holds the tables in ``studymirror.schema.TABLE_SCHEMAS``. Every public function in
the query modules takes ``(spark, data_dir)`` and returns a DataFrame; other arguments are optional.
The data directory is read-only. Queries that write output use a new directory under
``spark.checkpoint.dir`` unless given a path, so they preview a job's results without modifying the
source tables.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def sql_definitions() -> dict[str, str]:
    """Return the DuckDB equivalent of each query expressible in plain SQL, keyed by query name."""
    files = (resources.files(__name__) / "sql").iterdir()
    return {
        file.name.removesuffix(".sql"): file.read_text()
        for file in sorted(files, key=str)
    }
