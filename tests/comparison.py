"""Order-insensitive comparison of query results, with a floating-point tolerance."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quoteloom.schemas import TABLES
from quoteloom.sources.tables import table_path


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB SQL query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET timezone = 'UTC'")
        for name in TABLES:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                files = f"{path}/*.parquet" if os.path.isdir(path) else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs have the same column names, types and rows, ignoring row order."""
    actual = _sorted_table(actual)
    expected = _sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        _assert_same_values(
            name,
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
            tolerance,
        )


def _sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by all non-nested columns, floating-point ones last so that rounding errors do not reorder rows."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_same_values(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(
        expected.is_null()
    ), f"{name} is null in different rows"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), f"{name} differs in length"
        _assert_same_values(name, actual.flatten(), expected.flatten(), tolerance)
        return
    if pa.types.is_timestamp(actual.type) and actual.type.tz:
        actual, expected = (
            values.cast(pa.timestamp("us", "UTC")) for values in (actual, expected)
        )
    assert actual.type == expected.type, f"{name} differs in type"
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(), expected.drop_null(), tolerance, tolerance, err_msg=name
        )
    else:
        assert actual.equals(expected), f"{name} differs"
