"""Helpers for comparing a DataFrame with a SQL result or another DataFrame, ignoring row order."""

import io
from collections import Counter
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from swipesift.queries.splits import SELECT_REQUESTED_TRANSACTIONS_SQL


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL on the directory's Parquet tables. Must fit in memory; spilling is off."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def requested_keys(data_dir: str) -> Counter:
    """Return the expected count of each transaction key in the dataset's submission."""
    return Counter(
        run_sql(SELECT_REQUESTED_TRANSACTIONS_SQL, data_dir)["txkey"].to_pylist()
    )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors cannot reorder distinct rows."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    float_cols = [
        field.name for field in scalar_fields if pa.types.is_floating(field.type)
    ]
    keys = {
        field.name: table[field.name]
        for field in scalar_fields
        if field.name not in float_cols
    }
    keys |= {name: pc.round(table[name], 5) for name in float_cols}
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal column names, types and rows. The float tolerance is absolute and relative."""
    actual, expected = (
        _sort_rows(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert not pc.any(pc.is_nan(actual_col)).as_py(), name
            actual_col, expected_col = (
                col.to_numpy(zero_copy_only=False) for col in (actual_col, expected_col)
            )
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            value_pairs = enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            )
            mismatches = ((row, a, b) for row, (a, b) in value_pairs if a != b)
            assert actual_col.equals(
                expected_col
            ), f"{name}: row, actual, expected = {next(mismatches)}"


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
