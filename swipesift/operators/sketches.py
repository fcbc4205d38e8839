"""Approximate statistics with known error, for tables where exact results are too expensive.

Every row is scanned, but only summaries of bounded size are shuffled.
"""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    nanvl,
    percentile_approx,
    try_divide,
    xxhash64,
)

from swipesift.operators.distribution import QUANTILES
from swipesift.operators.group_stats import GROUP
from swipesift.operators.rank_correlation import (
    correlate_with_label,
    label_correlations_from_counts,
)
from swipesift.operators.reshape import restore_column_names, stack_keys, unpivot_values
from swipesift.schema import has_label
from swipesift.sources.scratch import materialize
from swipesift.sources.tables import create_local_df

_DOUBLE_BITS = 53
# 2**15 registers give a standard error of 0.6%.
_HLL_REGISTER_BITS = 15


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float] = QUANTILES,
    rank_error: float = 0.0005,
    decimals: int | None = None,
) -> DataFrame:
    """Estimate each column's quantiles with a relative rank error of at most ``rank_error``."""
    percentiles = percentile_approx(
        "value", list(probabilities.values()), round(1 / rank_error)
    )
    quantiles_df = (
        unpivot_values(df, columns, decimals=decimals)
        .groupBy("column_no")
        .agg(
            count("value").alias("n_values"),
            *(get(percentiles, i).alias(name) for i, name in enumerate(probabilities)),
        )
    )
    return restore_column_names(quantiles_df, columns).fillna(0, ["n_values"])


def _round_to_significant_bits(value: Column, bits: int) -> Column:
    """Round to ``bits`` significant bits using Veltkamp splitting, which preserves order."""
    scaled = value * float(2 ** (_DOUBLE_BITS - bits) + 1)
    return nanvl(scaled - (scaled - value), value)


def _find_columns_over_tolerance(bins: DataFrame, tolerance: float) -> list[int]:
    """Return the indices of columns whose worst-case error in rho exceeds ``tolerance``.

    Only a ``mixed`` bin treats distinct values as tied. Ranking them exactly could affect only
    that bin's fraud/non-fraud pairs and add at most its within-bin sum of squared rank deviations.
    """
    totals = (
        bins.selectExpr("*", "CAST(n_fraud + n_legit AS DOUBLE) AS n")
        .groupBy("column_no")
        .agg(
            expr("sum(IF(mixed, n_fraud * (n - n_fraud), 0)) AS open_pairs"),
            expr("sum(IF(mixed, n * n * n - n, 0)) / 12 AS open_spread"),
            expr("(pow(sum(n), 3) - sum(pow(n, 3))) / 12 AS rank_spread"),
            expr("sum(n_fraud) / sum(n) * sum(n_legit) AS label_spread"),
        )
    )
    error_bound = expr(
        "try_divide(open_pairs, 2 * sqrt(rank_spread * label_spread))"
        " + try_divide(open_spread, 2 * rank_spread)"
    )
    over_tolerance = (col("open_spread") > 0) & coalesce(
        error_bound > tolerance, lit(True)
    )
    return [
        row.column_no
        for row in totals.filter(over_tolerance).select("column_no").collect()
    ]


def approx_label_correlation(
    df: DataFrame,
    columns: Sequence[str],
    decimals: int,
    tolerance: float = 0.002,
    bits: int = 13,
) -> DataFrame:
    """Approximate ``correlate_with_label`` with an error in rho of at most ``tolerance``.

    Values that round to the same ``bits`` significant bits are binned as ties, which bounds the
    number of values to sort. Columns for which the bins are too coarse fall back to exact ranking.
    """
    unpivoted_df = unpivot_values(df.filter(has_label()), columns, ["label"], decimals)
    bins = materialize(
        unpivoted_df.groupBy(
            "column_no", _round_to_significant_bits(col("value"), bits).alias("bin")
        )
        .agg(
            F.sum("label").alias("n_fraud"),
            F.sum(1 - col("label")).alias("n_legit"),
            (F.min("value") < F.max("value")).alias("mixed"),
        )
        .filter(isnotnull("mixed"))
        .withColumnRenamed("bin", "value")
    )
    scores = label_correlations_from_counts(bins, columns)
    exact_columns = [
        columns[column_no]
        for column_no in _find_columns_over_tolerance(bins, tolerance)
    ]
    if exact_columns:
        scores = scores.filter(~col("feature").isin(exact_columns))
        scores = scores.unionByName(correlate_with_label(df, exact_columns, decimals))
    return scores.drop("tau_b")


def approx_distinct(
    df: DataFrame, columns: Sequence[str], splits: Sequence[str]
) -> DataFrame:
    """Return non-null and approximate distinct counts per split and overall (split ``all``)."""
    unpivoted_df = stack_keys(df, columns).filter(isnotnull("key_value"))
    # Hash first so that empty strings are counted; the HLL sketch would otherwise skip them.
    sketches = unpivoted_df.groupBy("split", col("key_name").alias("column_name")).agg(
        count("*").alias("n_values"),
        hll_sketch_agg(xxhash64("key_value"), _HLL_REGISTER_BITS).alias("sketch"),
    )
    estimates = (
        sketches.withColumn("split", explode(array("split", lit("all"))))
        .groupBy("split", "column_name")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("n_distinct"),
        )
        .withColumn("n_distinct", least("n_distinct", "n_values"))
    )
    split_column_pairs = create_local_df(
        df.sparkSession,
        product([*splits, "all"], columns),
        "split string, column_name string",
    )
    return split_column_pairs.join(estimates, ["split", "column_name"], "left").fillna(
        0
    )


def frequent_values(
    df: DataFrame, keys: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a key column's non-null values.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per key, with no false
    negatives. A second pass counts only those candidates, so the reported counts are exact.
    """
    frequent_items = df.select([col(key).cast("string") for key in keys]).freqItems(
        keys, min_share / 2
    )
    candidates = create_local_df(
        df.sparkSession,
        (
            (key, value, value)
            for key, values in zip(keys, frequent_items.first(), strict=True)
            for value in values
        ),
        "key_name string, key_value string, candidate string",
    )
    # All non-candidate values are counted in one group, with a null candidate.
    counts = (
        stack_keys(df, keys)
        .join(broadcast(candidates), list(GROUP), "left")
        .groupBy("key_name", "candidate")
        .agg(count("key_value").alias("n_rows"))
    )
    return counts.selectExpr(
        "key_name",
        "candidate AS key_value",
        "sum(n_rows) OVER (PARTITION BY key_name) AS n_values",
        "n_rows",
    ).filter(isnotnull("key_value") & (try_divide("n_rows", "n_values") >= min_share))
