"""Helpers for comparing Spark results with DuckDB query results and with each other."""

import math
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(query))


def _sort_key(value: Any) -> tuple:
    if isinstance(value, float):
        return (True, round(value + 1.234e-7, 5))
    return (value is not None, value)


def to_records(table: pa.Table | DataFrame, ordered: bool = False) -> list[tuple]:
    """Return rows as tuples, sorted unless ``ordered``. Float columns come last in the sort key."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = list(zip(*(column.to_pylist() for column in table.columns)))
    is_float = [pa.types.is_floating(data_type) for data_type in table.schema.types]
    column_order = sorted(range(table.num_columns), key=is_float.__getitem__)
    return (
        rows
        if ordered
        else sorted(rows, key=lambda row: [_sort_key(row[i]) for i in column_order])
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    records = to_records(df.selectExpr(*columns))
    return records if len(columns) > 1 else [value for (value,) in records]


def _close(one: Any, other: Any) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-9)
    return one == other


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return datetime.__name__
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_tables_equal(
    actual: DataFrame, expected: pa.Table | DataFrame, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, with a tolerance of 1e-9 for doubles."""
    actual = actual.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    schemas = [
        [(field.name, _type_name(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert (
        schemas[0] == schemas[1]
    ), f"columns differ: {set(schemas[0]) ^ set(schemas[1])}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        to_records(actual, ordered), to_records(expected, ordered)
    ):
        assert row == expected_row or all(
            map(_close, row, expected_row)
        ), f"{row} instead of {expected_row}"
