"""Helpers for selecting columns and unpivoting them so one aggregation covers many columns."""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from swipesift.functions.numbers import build_round_sql
from swipesift.schema import require_columns
from swipesift.sources.tables import create_local_df

# Wider scans generate code that is too large for the JVM to JIT-compile, and run much slower.
COLUMNS_PER_SCAN = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select columns by name in a single JVM call, regardless of the number of columns."""
    return df.selectExpr(*(f"`{name}`" for name in names))


def drop_named_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop columns and, unlike ``DataFrame.drop``, fail on a name that does not exist."""
    require_columns(df, names)
    return df.drop(*names)


def names_matching(names: Iterable[str], pattern: str) -> list[str]:
    return [name for name in names if re.fullmatch(pattern, name)]


def select_by_regex(
    df: DataFrame, pattern: str, keep_cols: Sequence[str] = ("label",)
) -> DataFrame:
    """Select columns whose full name matches ``pattern`` (case-sensitive), then ``keep_cols``."""
    matching_cols = [
        name for name in names_matching(df.columns, pattern) if name not in keep_cols
    ]
    return select_columns(df, [*matching_cols, *keep_cols])


def doubles_sql(
    df: DataFrame, columns: Iterable[str], decimals: int | None
) -> list[str]:
    """Build SQL casting each numeric column to double; ``decimals`` rounds existing double columns."""
    cols_to_round = {
        name for name, dtype in df.dtypes if dtype == "double" and decimals is not None
    }
    return [
        (
            build_round_sql(name, decimals)
            if name in cols_to_round
            else f"CAST(`{name}` AS DOUBLE)"
        )
        for name in columns
    ]


def select_doubles(
    df: DataFrame, columns: Sequence[str], decimals: int | None
) -> DataFrame:
    named_exprs = zip(doubles_sql(df, columns, decimals), columns, strict=True)
    return df.selectExpr(*(f"{sql} AS `{name}`" for sql, name in named_exprs))


def stack_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repeat each row once per key column, adding ``key_name`` and ``key_value`` (as a string)."""
    stack_args = ", ".join(f"'{key}', CAST(`{key}` AS STRING)" for key in keys)
    return df.selectExpr(
        "*", f"stack({len(keys)}, {stack_args}) AS (key_name, key_value)"
    )


def unpivot_in_batches(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    decimals: int | None = None,
) -> Iterator[DataFrame]:
    """Unpivot numeric columns in batches to ``id_cols``, ``column_no`` and ``value`` (a double).

    Each batch scans a subset of the columns, so a wide table should be stored in a columnar format.
    """
    value_sql = (
        "value"
        if decimals is None
        else f"{build_round_sql('value', decimals)} AS value"
    )
    for start in range(0, len(columns), COLUMNS_PER_SCAN):
        batch_sql = ", ".join(
            doubles_sql(df, columns[start : start + COLUMNS_PER_SCAN], None)
        )
        unpivoted_df = df.selectExpr(
            *id_cols, f"posexplode(array({batch_sql})) AS (column_no, value)"
        )
        yield unpivoted_df.selectExpr(
            *id_cols, f"column_no + {start} AS column_no", value_sql
        )


def unpivot_values(
    df: DataFrame,
    columns: Sequence[str],
    id_cols: Sequence[str] = (),
    decimals: int | None = None,
) -> DataFrame:
    """Union all batches from ``unpivot_in_batches`` into one DataFrame."""
    return union_all(unpivot_in_batches(df, columns, id_cols, decimals))


def restore_column_names(
    stats_df: DataFrame, columns: Sequence[str], output_col: str = "feature"
) -> DataFrame:
    """Replace ``column_no`` with the column name; columns without statistics get a row of nulls."""
    names_df = create_local_df(
        stats_df.sparkSession, enumerate(columns), f"column_no int, {output_col} string"
    )
    return names_df.join(stats_df, "column_no", "left").drop("column_no")
