"""Helpers for comparing Spark results with DuckDB results or expected rows."""

from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in an in-process DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _as_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as a list of tuples."""
    return list(zip(*(column.to_pylist() for column in _as_arrow(table).columns)))


def assert_rows(actual: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = Counter(collect_rows(actual))
    expected_counts = Counter(map(tuple, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, lacking {missing[:3]}"


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point values are compared to nine significant digits.
    """
    actual_table, expected_table = _as_arrow(actual), _as_arrow(expected)
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    float_columns = [
        field.name for field in actual_table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        name for name in actual_table.schema.names if name not in float_columns
    ]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual_table, expected_table = actual_table.sort_by(
        sort_keys
    ), expected_table.sort_by(sort_keys)
    if not all(
        actual_table[name].equals(expected_table[name]) for name in exact_columns
    ):
        assert_rows(
            actual_table.select(exact_columns),
            collect_rows(expected_table.select(exact_columns)),
        )
    for name in float_columns:
        assert actual_table[name].is_null().equals(expected_table[name].is_null())
        np.testing.assert_allclose(
            actual_table[name], expected_table[name], rtol=1e-9, atol=1e-12
        )


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of running ``sql`` in DuckDB."""
    assert_same_table(actual, run_sql(sql, data_dir))
