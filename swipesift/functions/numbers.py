"""Safe arithmetic: undefined results are null rather than an error or NaN."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    expr,
    lit,
    signum,
    sqrt,
    try_divide,
    var_pop,
    when,
)

_LONG_LIMIT = 2**63
# Doubles of this magnitude or larger have no fractional part to round.
_DOUBLE_INTEGRAL_THRESHOLD = 2**52


def truncate_to_long(column: str) -> Column:
    """Truncate a column of numbers or numeric strings to a long; null on overflow."""
    double_sql = f"try_cast(`{column}` AS DOUBLE)"
    return expr(
        f"IF({double_sql} < {_LONG_LIMIT}D, try_cast({double_sql} AS BIGINT), NULL)"
    )


def build_round_sql(column: str, decimals: int) -> str:
    """Build SQL that rounds a column half away from zero and normalizes negative zero.

    Spark's ``round`` converts every double to a decimal string; this stays in floating point,
    which matters for performance when hundreds of columns are rounded.
    """
    scaled_abs = f"abs(`{column}`) * 1e{decimals}"
    rounded = f"signum(`{column}`) * floor({scaled_abs} + 0.5D) / 1e{decimals} + 0D"
    return f"IF({scaled_abs} < {_DOUBLE_INTEGRAL_THRESHOLD}D, {rounded}, `{column}`)"


def round_array(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round an array of doubles, matching ``build_round_sql`` bit for bit."""
    scale = float(f"1e{decimals}")
    with np.errstate(over="ignore"):
        scaled_abs = np.abs(values) * scale
    rounded = np.sign(values) * np.floor(scaled_abs + 0.5) / scale + 0.0
    return np.where(scaled_abs < _DOUBLE_INTEGRAL_THRESHOLD, rounded, values)


def zscore(value: Column, mean: Column, std: Column) -> Column:
    """Compute the z-score; null if the standard deviation is 0 or null."""
    # Halve both operands first so the subtraction cannot overflow a double.
    return try_divide(value * 0.5 - mean * 0.5, std) * 2


def null_to_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return null_to_zero(try_divide(numerator, denominator))


def correlation_from_moments(
    co_moment: Column, sum_sq_a: Column, sum_sq_b: Column
) -> Column:
    """Compute a correlation from a co-moment and both sums of squares.

    The result is clamped to [-1, 1], and is null if either variable has zero variance.
    """
    corr = try_divide(co_moment, sqrt(sum_sq_a) * sqrt(sum_sq_b))
    return when(F.abs(corr) > 1, signum(corr)).otherwise(corr)


def safe_pearson_corr(a: Column, b: Column) -> Column:
    """Compute a group's Pearson correlation. Expects rows in which both values are non-null.

    Unlike ``F.corr``, this accepts a constant column, for which it returns null.
    """
    var_a, var_b = (when(F.min(col) < F.max(col), var_pop(col)) for col in (a, b))
    return correlation_from_moments(covar_pop(a, b), var_a, var_b)
