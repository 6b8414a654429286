"""Helpers for comparing DataFrames with DuckDB query results."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from galecast.schemas import TABLE_SCHEMAS


def connect(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    conn = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
    for table in TABLE_SCHEMAS:
        conn.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    return conn


def run_duckdb_query(data_dir, sql: str) -> pa.Table:
    with connect(data_dir) as conn:
        return pa.table(conn.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that rounding errors cannot misalign the compared rows."""
    exact_columns = [
        table[f.name]
        for f in table.schema
        if not pa.types.is_floating(f.type) and not pa.types.is_nested(f.type)
    ]
    rounded_columns = [
        pc.add(pc.round(table[f.name], 6), 0.0)
        for f in table.schema
        if pa.types.is_floating(f.type)
    ]
    sort_keys = pa.table(
        {
            str(index): column
            for index, column in enumerate(exact_columns + rounded_columns)
        }
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing doubles to about nine digits."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type} instead of {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-7,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = [
                pair
                for pair in zip(actual.to_pylist(), expected.to_pylist())
                if pair[0][name] != pair[1][name]
            ]
            raise AssertionError(
                f"{name} differs in {len(mismatches)} rows, first {mismatches[0]}"
            )
