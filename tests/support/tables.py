"""Helpers to read and write test data folders and compare results ignoring row order."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from studymirror.schema import TABLE_SCHEMAS


def write_rows(path, schema, rows):
    """Write dict rows to a single Parquet file with small row groups."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(DataType.fromDDL(schema)))
    pq.write_table(table, path, row_group_size=50)
    return str(path)


def write_folder(folder, tables):
    """Write a data folder. Omitted tables are written with no rows."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(f"{folder}/{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def read_folder(folder):
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist()
        for name in TABLE_SCHEMAS
    }


def run_sql(folder, sql):
    """Run a DuckDB query against a data folder and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, rounding floats to nine decimal places."""
    actual = _to_multiset(actual)
    expected = _to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:3]}\nmissing: {missing[:3]}"


def _to_multiset(rows):
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(_normalize_cell, row)) for row in rows)


def _normalize_cell(cell):
    if isinstance(cell, float):
        return round(cell, 9)
    return tuple(cell) if isinstance(cell, list) else cell
