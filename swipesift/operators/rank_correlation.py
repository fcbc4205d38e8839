"""Rank correlation of many columns with a binary label, without ranking individual rows.

With two classes, Spearman's rho, Kendall's tau-b and ROC AUC can all be derived from three totals
over the sorted distinct values:

* ``lead``: concordant minus discordant pairs, where a pair of a fraud and a legitimate row is
  concordant if the fraud has the greater value;
* ``untied``: the number of row pairs with different values;
* ``rank_spread``: the sum of squared deviations of the average ranks from their mean.

Each total over a run of consecutive values is the sum of its sub-runs' totals plus a term that
treats each sub-run as one tie group. The same aggregation is therefore applied twice: first within
value ranges and then across them.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, try_divide

from swipesift.functions.numbers import (
    correlation_from_moments,
    null_to_zero,
    safe_pearson_corr,
)
from swipesift.operators.distribution import value_counts
from swipesift.operators.ordering import (
    RANGE_ID,
    preceding_rows_window,
    shuffle_into_ranges,
)
from swipesift.operators.reshape import restore_column_names, unpivot_values
from swipesift.schema import has_label
from swipesift.sources.scratch import materialize
from swipesift.sources.tables import create_local_df

_TIE_GROUP_INITIAL_TOTALS = [
    f"0D AS {total}" for total in ("lead", "untied", "rank_spread")
]


def _with_label_counts_below(
    runs: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    prior_window = preceding_rows_window(by, [order_col])
    return runs.withColumns(
        {
            f"{label}_below": null_to_zero(F.sum(f"n_{label}").over(prior_window))
            for label in ("fraud", "legit")
        }
    )


def _merge_runs(runs: DataFrame, by: Sequence[str]) -> DataFrame:
    # Cast to double: products of three counts overflow 64-bit integers at a few million rows.
    run_stats = runs.withColumns(
        {name: col(name).cast("double") for name in ("fraud_below", "legit_below")}
    ).selectExpr("*", "n_fraud + n_legit AS size", "fraud_below + legit_below AS below")
    return run_stats.groupBy(*by).agg(
        expr("sum(n_fraud) AS n_fraud"),
        expr("sum(n_legit) AS n_legit"),
        expr("sum(lead + n_fraud * legit_below - n_legit * fraud_below) AS lead"),
        expr("sum(untied + size * below) AS untied"),
        expr("sum(rank_spread + size * below * (below + size) / 4) AS rank_spread"),
    )


def compute_rank_correlations(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_values``, ``spearman`` and ``tau_b`` per group.

    Correlations are null if the value or label is constant. ``counts`` has one row per group and
    ``value``, with ``n_fraud`` and ``n_legit``. It should be materialised unless it is already
    range-partitioned, as by ``count_values_by_range``.
    """
    values_df = counts.filter(isnotnull("value"))
    partition_cols = [RANGE_ID, *by]
    if RANGE_ID not in counts.columns:
        projected_df = values_df.select(*by, "value", "n_fraud", "n_legit")
        values_df = _with_label_counts_below(
            shuffle_into_ranges(projected_df, by, ["value"]), partition_cols, "value"
        )
    range_totals = _merge_runs(
        values_df.selectExpr("*", *_TIE_GROUP_INITIAL_TOTALS), partition_cols
    )
    group_totals = _merge_runs(_with_label_counts_below(range_totals, by, RANGE_ID), by)
    n_values = col("n_fraud") + col("n_legit")
    cross_class_pairs = col("n_fraud").cast("double") * col("n_legit")
    label_sum_of_squares = try_divide(cross_class_pairs, n_values)
    return group_totals.select(
        *by,
        n_values.alias("n_values"),
        correlation_from_moments(
            col("lead") / 2, col("rank_spread"), label_sum_of_squares
        ).alias("spearman"),
        correlation_from_moments(col("lead"), col("untied"), cross_class_pairs).alias(
            "tau_b"
        ),
    )


def label_correlations_from_counts(
    counts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Run ``compute_rank_correlations`` per ``feature`` on the ``value_counts`` of ``columns``."""
    return restore_column_names(
        compute_rank_correlations(counts, ["column_no"]), columns
    ).fillna(0, ["n_values"])


def correlate_with_label(
    df: DataFrame, columns: Sequence[str], decimals: int | None = None
) -> DataFrame:
    """Compute rho and tau-b per ``feature`` over rows with a non-null value and a label of 0 or 1."""
    return label_correlations_from_counts(value_counts(df, columns, decimals), columns)


def correlate_per_split(
    df: DataFrame, columns: Sequence[str], splits: Sequence[str]
) -> DataFrame:
    """Compute each column's Pearson and Spearman correlation with the label, per split."""
    group_cols = ["split", "column_no"]
    labelled_df = df.filter(has_label())
    spearman_df = compute_rank_correlations(
        materialize(value_counts(labelled_df, columns, by=["split"])), group_cols
    )
    pearson_df = (
        unpivot_values(labelled_df, columns, ["split", "label"])
        .filter(isnotnull("value"))
        .groupBy(*group_cols)
        .agg(safe_pearson_corr(col("value"), col("label")).alias("pearson"))
    )
    split_column_pairs = create_local_df(
        df.sparkSession,
        ((split, *column) for split, column in product(splits, enumerate(columns))),
        "split string, column_no int, column_name string",
    )
    return (
        split_column_pairs.join(spearman_df, group_cols, "left")
        .join(pearson_df, group_cols, "left")
        .select("split", "column_name", "n_values", "pearson", "spearman")
        .fillna(0, ["n_values"])
    )
