"""Sigma clipping: per-group mean and standard deviation after iterative outlier removal.

The input is scanned once and aggregated into each group's distinct amounts and their frequencies.
Nearly all groups have few enough distinct amounts to be clipped within one task. Larger groups
stay distributed and take one job per iteration. Both paths retain the same interval.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    least,
    lit,
    max_by,
    sort_array,
    struct,
)

from swipesift.functions import moments
from swipesift.operators.lookup import Lookup, attach
from swipesift.operators.reshape import union_all
from swipesift.sources.scratch import materialize

_STATS_SCHEMA = "n_amounts long, n_kept long, n_rounds int, mean double, std double"
# Tolerances, so that rounding error alone never makes an amount an outlier.
_ABSOLUTE_ALLOWANCE = 1e-9
_RELATIVE_ALLOWANCE = 1e-13


def _clip_bounds[T: (np.ndarray, Column)](
    mean: T, std: T, sigmas: float, abs_fn: Callable[[T], T]
) -> tuple[T, T]:
    """Return the inclusive lower and upper bounds for one clipping iteration."""
    radius = (
        sigmas * std + _ABSOLUTE_ALLOWANCE + _RELATIVE_ALLOWANCE * (abs_fn(mean) + std)
    )
    return mean - radius, mean + radius


def _clip_groups(
    group: np.ndarray, amount: np.ndarray, counts: np.ndarray, sigmas: float
) -> list[pa.Array]:
    """Clip groups 0, 1, ... and return the ``_STATS_SCHEMA`` columns.

    Each group must be a contiguous run of sorted, distinct amounts.
    """
    n_amounts = np.bincount(group, counts).astype(np.int64)
    n_kept = n_amounts.copy()
    n_rounds = np.zeros(len(n_amounts), np.int32)
    mean, std, scale = np.zeros((3, len(n_amounts)))
    while len(group):
        active, starts = np.unique(group, return_index=True)
        n_kept[active] = np.add.reduceat(counts, starts)
        # Shift by the group minimum before summing, so identical amounts have an exact mean.
        # Scale each group by a power of two near its magnitude, so squaring cannot overflow.
        scale[active] = np.ldexp(
            0.5, np.frexp(np.maximum.reduceat(np.abs(amount), starts))[1]
        )
        scaled = amount / scale[group]
        mean[active] = scaled[starts]
        mean[active] += (
            np.add.reduceat(counts * (scaled - mean[group]), starts) / n_kept[active]
        )
        sum_sq = np.add.reduceat(counts * np.square(scaled - mean[group]), starts)
        mean[active] *= scale[active]
        std[active] = scale[active] * np.sqrt(
            sum_sq / np.maximum(n_kept[active] - 1, 1)
        )
        lo, hi = _clip_bounds(mean, std, sigmas, np.abs)
        is_outlier = (amount < lo[group]) | (amount > hi[group])
        has_outliers = np.bincount(group[is_outlier], minlength=len(n_amounts)) > 0
        n_rounds += has_outliers
        is_pending = has_outliers[group] & ~is_outlier
        group = group[is_pending]
        amount = amount[is_pending]
        counts = counts[is_pending]
    return [
        *map(pa.array, (n_amounts, n_kept, n_rounds, mean)),
        pa.array(std, mask=n_kept < 2),
    ]


def _clip_in_tasks(counts: DataFrame, key: str, sigmas: float) -> DataFrame:
    def clip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("prices")
            amount, weights = (field.to_numpy() for field in lists.flatten().flatten())
            stats = _clip_groups(
                lists.value_parent_indices().to_numpy(), amount, weights, sigmas
            )
            names = [key, "n_amounts", "n_kept", "n_rounds", "mean", "std"]
            yield pa.RecordBatch.from_arrays([batch.column(key), *stats], names)

    sorted_amounts = sort_array(collect_list(struct("amount", "copies"))).alias(
        "prices"
    )
    key_type = dict(counts.dtypes)[key]
    return (
        counts.groupBy(key)
        .agg(sorted_amounts)
        .mapInArrow(clip, f"{key} {key_type}, {_STATS_SCHEMA}")
    )


def _summarise_weighted_amounts(counts: DataFrame, *by: str) -> DataFrame:
    """Summarise each group's amounts into the ``kept`` struct, weighted by ``copies``.

    Spark has no weighted variance, so amounts with the same frequency are aggregated first.
    """
    partial_summary = moments.repeated(
        moments.summarise("amount"), col("copies")
    ).alias("part")
    pivot = max_by("part.mean", "part.n").over(Window.partitionBy(*by))
    sums = moments.shifted_sum_aggregates(col("part"), col("pivot"))
    return (
        counts.groupBy(*by, "copies")
        .agg(partial_summary)
        .withColumn("pivot", pivot)
        .groupBy(*by, "pivot")
        .agg(*(total.alias(name) for name, total in sums.items()))
        .select(*by, moments.summary_from_sums(col("pivot")).alias("kept"))
    )


def _clip_distributed(
    counts: DataFrame, key: str, sigmas: float
) -> Iterator[DataFrame]:
    """Yield the statistics of the groups that converge in each iteration.

    A group's retained amounts always form an interval, so only ``lo`` and ``hi`` are tracked.
    """
    summary = col("kept")
    mean = col("kept.mean")
    std = moments.std(col("kept"))
    lower, upper = _clip_bounds(mean, std, sigmas, F.abs)
    lo = greatest(summary["lo"], lower).alias("lo")
    hi = least(summary["hi"], upper).alias("hi")
    converged = (lo == summary["lo"]) & (hi == summary["hi"])

    groups = materialize(
        _summarise_weighted_amounts(counts, key).withColumn("n_amounts", summary["n"])
    )
    for n_rounds in count():
        yield groups.filter(converged).select(
            key,
            "n_amounts",
            summary["n"].alias("n_kept"),
            lit(n_rounds).alias("n_rounds"),
            mean.alias("mean"),
            std.alias("std"),
        )
        intervals = Lookup.measure(
            groups.filter(~converged).select(key, "n_amounts", lo, hi), key
        )
        if intervals.is_empty:
            return
        with_bounds = attach(counts, intervals, how="inner", spread_by=["amount"])
        inliers = with_bounds.filter("amount BETWEEN lo AND hi")
        groups = materialize(_summarise_weighted_amounts(inliers, key, "n_amounts"))


def compute_clipped_stats(
    df: DataFrame,
    key: str,
    amount_col: str = "conam",
    sigmas: float = 3.0,
    max_prices_per_task: int = 100_000,
) -> DataFrame:
    """Compute sigma-clipped statistics for each group that has a non-null amount.

    Each iteration removes all amounts more than ``sigmas`` standard deviations from the mean.
    Returns the original and retained counts, iteration count, mean and standard deviation.
    """
    if sigmas < 1:
        raise ValueError("clipping at less than one deviation can empty a group")
    amounts = df.select(key, col(amount_col).alias("amount")).dropna(subset="amount")
    counts = materialize(
        amounts.groupBy(key, "amount").agg(F.count("*").alias("copies"))
    )
    sizes = counts.groupBy(key).count()
    large_keys = Lookup.compute(
        sizes.filter(col("count") > max_prices_per_task).select(key), key
    )

    small_groups = attach(counts, large_keys, how="left_anti", spread_by=["amount"])
    stats_dfs = [_clip_in_tasks(small_groups, key, sigmas)]
    if not large_keys.is_empty:
        large_groups = attach(counts, large_keys, how="left_semi", spread_by=["amount"])
        stats_dfs += _clip_distributed(materialize(large_groups), key, sigmas)
    return union_all(stats_dfs).withColumnsRenamed(
        {"mean": f"{amount_col}_mean", "std": f"{amount_col}_std"}
    )
