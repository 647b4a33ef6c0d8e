"""Column expressions for change records: upserts, deletions and change-log entries."""

from pyspark.sql import Column
from pyspark.sql.functions import array_contains, coalesce, col, lit, when

from studymirror.schema import (
    COLUMNS_TO_UPDATE,
    CORE,
    DELETE,
    DERIVED,
    OPERATION,
    Component,
)


def is_operation(operation: str) -> Column:
    """Return whether the row's operation type is ``operation``."""
    return col(OPERATION) == operation


def names(component: Component) -> Column:
    """Return whether the columns to update include ``component``, or false if the list is null."""
    return coalesce(array_contains(COLUMNS_TO_UPDATE, component.column), lit(False))


def writes(component: Component) -> Column:
    """Return whether the row upserts the payload of ``component``."""
    return ~is_operation(DELETE) & names(component)


def classify_change_pattern(
    core_changed: Column, derived_changed: Column, default: str
) -> Column:
    """Map component change flags to ``BOTH``, ``CORE_ONLY``, ``DERIVED_ONLY`` or ``default``."""
    return (
        when(core_changed & derived_changed, "BOTH")
        .when(core_changed, "CORE_ONLY")
        .when(derived_changed, "DERIVED_ONLY")
        .otherwise(default)
    )


def pattern_from_components() -> Column:
    """Classify a row by the components in its columns to update, or ``UNKNOWN`` if it has none."""
    return classify_change_pattern(names(CORE), names(DERIVED), "UNKNOWN")
