"""Helpers for comparing Spark results with DuckDB reference results on the same input tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattmill.sources.tables import SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that the schema and rows match the DuckDB query result, ignoring row order. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert_same_table(actual_df.toArrow(), expected)
    return expected.num_rows


def assert_same_rows(left_df: DataFrame, right_df: DataFrame) -> None:
    assert_same_table(left_df.toArrow(), right_df.toArrow())


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and tolerating floating-point summation error."""
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"columns {schemas[0]}, expected {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            is_equal = np.isclose(
                left.fill_null(0).to_numpy(),
                right.fill_null(0).to_numpy(),
                rtol=1e-9,
                atol=1e-7,
            )
        else:
            is_equal = pc.equal(left, right).fill_null(True).to_numpy()
        mismatch_indices = np.flatnonzero(
            ~is_equal | (left.is_null().to_numpy() != right.is_null().to_numpy())
        )
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows: "
            f"{actual.take(mismatch_indices[:2]).to_pylist()}, expected {expected.take(mismatch_indices[:2]).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
