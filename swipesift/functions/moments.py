"""Mergeable summary statistics for a numerically stable mean and standard deviation.

A summary is a struct of the count ``n``, the ``mean``, the population standard deviation
``spread``, the minimum ``lo`` and the maximum ``hi``. Central moments, unlike raw sums of squares,
stay precise for large, nearly equal values. The min and max detect constant input exactly, where
rounding error would otherwise appear as variance. A null struct represents an empty summary.

Squaring a very large value overflows a double. Every sum is therefore also computed on values
scaled down by a power of two, which loses no precision. The min and max determine which is used.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    hypot,
    least,
    lit,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from swipesift.functions.numbers import null_to_zero

_OVERFLOW_THRESHOLD = 1e140
_SCALE_FACTORS = {"plain": 1.0, "huge": 2.0**540}


def _compute_with_scaling(
    lo: Column, hi: Column, stat_fn: Callable[[str], Column]
) -> Column:
    """Evaluate ``stat_fn`` at the named scale that avoids overflow, then restore original units."""
    may_overflow = (hi > _OVERFLOW_THRESHOLD) | (lo < -_OVERFLOW_THRESHOLD)
    return when(may_overflow, stat_fn("huge") * _SCALE_FACTORS["huge"]).otherwise(
        stat_fn("plain")
    )


def _aggregate_without_overflow(
    agg_fn: Callable[[Column], Column], column: str
) -> Column:
    scaled_values = {
        "plain": col(column),
        "huge": col(column) * (1 / _SCALE_FACTORS["huge"]),
    }
    return _compute_with_scaling(
        F.min(column), F.max(column), lambda scale: agg_fn(scaled_values[scale])
    )


def _build_summary(
    n: Column, mean: Column, std_pop: Column, lo: Column, hi: Column
) -> Column:
    has_variance = lo < hi
    return struct(
        n.alias("n"),
        when(has_variance, mean).otherwise(lo).alias("mean"),
        when(has_variance, std_pop).otherwise(0.0).alias("spread"),
        lo.alias("lo"),
        hi.alias("hi"),
    )


def summarise_value(value: Column) -> Column:
    """Build the summary of a single nullable value."""
    return _build_summary(value.isNotNull().cast("long"), value, lit(0.0), value, value)


def summarise(column: str) -> Column:
    """Aggregate a group's non-null values into a summary."""
    mean, std_pop = (
        _aggregate_without_overflow(agg_fn, column) for agg_fn in (avg, stddev_pop)
    )
    return _build_summary(count(column), mean, std_pop, F.min(column), F.max(column))


def repeated(summary: Column, n_repeats: Column) -> Column:
    """Return the summary with every value counted ``n_repeats`` times."""
    return summary.withField("n", summary["n"] * n_repeats)


def merge(a: Column, b: Column) -> Column:
    """Merge the summaries of two disjoint samples (Chan, Golub and LeVeque, 1979)."""
    n_a = null_to_zero(a["n"])
    n_b = null_to_zero(b["n"])
    weight_a = try_divide(n_a, n_a + n_b)
    weight_b = try_divide(n_b, n_a + n_b)
    half_delta = null_to_zero(b["mean"] / 2 - a["mean"] / 2)
    within_std = hypot(
        null_to_zero(a["spread"]) * sqrt(weight_a),
        null_to_zero(b["spread"]) * sqrt(weight_b),
    )
    return _build_summary(
        n_a + n_b,
        2 * (coalesce(a["mean"], b["mean"]) / 2 + half_delta * weight_b),
        hypot(within_std, half_delta * sqrt(4 * weight_a * weight_b)),
        least(a["lo"], b["lo"]),
        greatest(a["hi"], b["hi"]),
    )


def shifted_sum_aggregates(summary: Column, shift: Column) -> dict[str, Column]:
    """Build aggregates over summaries, keyed by the column names ``summary_from_sums`` reads.

    ``shift`` must be the same in all merged rows and should be one of their means: shifting by a
    value within the data range avoids catastrophic cancellation.
    """
    aggs = {
        "_n": F.sum(summary["n"]),
        "_lo": F.min(summary["lo"]),
        "_hi": F.max(summary["hi"]),
    }
    for scale, factor in _SCALE_FACTORS.items():
        offset = summary["mean"] / factor - shift / factor
        std_pop = summary["spread"] / factor
        aggs[f"_linear_{scale}"] = F.sum(summary["n"] * offset)
        aggs[f"_squares_{scale}"] = F.sum(
            summary["n"] * (std_pop * std_pop + offset * offset)
        )
    return aggs


def summary_from_sums(shift: Column) -> Column:
    """Build the merged summary from the columns produced by ``shifted_sum_aggregates``."""

    def mean_offset(scale: str) -> Column:
        return try_divide(f"_linear_{scale}", "_n")

    def std_pop(scale: str) -> Column:
        variance = try_divide(f"_squares_{scale}", "_n") - mean_offset(
            scale
        ) * mean_offset(scale)
        return sqrt(greatest(variance, lit(0.0)))

    lo, hi = col("_lo"), col("_hi")
    mean = _compute_with_scaling(
        lo, hi, lambda scale: shift / _SCALE_FACTORS[scale] + mean_offset(scale)
    )
    return _build_summary(
        null_to_zero("_n"), mean, _compute_with_scaling(lo, hi, std_pop), lo, hi
    )


def std(summary: Column) -> Column:
    """Return the sample standard deviation: null if ``n < 2``, exactly 0 for constant input."""
    n = summary["n"]
    return when(n > 1, summary["spread"] * sqrt(n / (n - 1)))


def stable_mean(column: str) -> Column:
    """Compute a group's mean, with no rounding error if all values are equal."""
    return when(
        F.min(column) < F.max(column), _aggregate_without_overflow(avg, column)
    ).otherwise(F.min(column))


def stable_std(column: str) -> Column:
    """Compute a group's sample standard deviation, with the same edge cases as ``std``."""
    sample_std = _aggregate_without_overflow(stddev_samp, column)
    return when(F.min(column) < F.max(column), sample_std).when(count(column) > 1, 0.0)
