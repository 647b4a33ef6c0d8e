"""General-purpose column expression helpers."""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    sha2,
    struct,
    transform,
    trunc,
    unhex,
    when,
    xxhash64,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return transform(array(value), lambda x: body(x))[0]


def record(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return struct(*(column.alias(name) for name, column in fields.items()))


def explode_records(records: Iterable[Column]) -> Column:
    """Return a generator expression that emits one row per non-null struct in ``records``."""
    return inline(array_compact(array(*records)))


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, preserving input order."""
    labels = (when(condition, label) for label, condition in conditions.items())
    return array_compact(array(*labels))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections reuse their values.

    Predicate pushdown copies a projected expression into the filter, which would parse a document
    twice. Spark never does this with the output of a generator.
    """
    return rows.select("*", inline(array(record(**columns))))


def digest(text: Column | str) -> Column:
    """Return a string's SHA-256 hash, to shuffle in its place when only equality matters."""
    return unhex(sha2(text, 256))


def in_sample(column: str, fraction: float) -> Column:
    """Return a predicate that samples approximately ``fraction`` of the distinct values.

    Sampling is hash-based and deterministic, so the same values are selected in every table.
    """
    return xxhash64(column) / 2.0**64 + 0.5 <= fraction


def instant(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, unaffected by the session time zone."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference between two ``timestamp_ntz`` values in fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def truncate_to_month(timestamp_column: str) -> Column:
    """Return the first day of a timestamp's month."""
    return trunc(col(timestamp_column).cast("date"), "month")
