"""Profiles of ID, code and flag columns: top values, fraud rates, and drift between splits."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    first,
    isnotnull,
    lit,
    row_number,
    try_divide,
    when,
)

from swipesift.operators.group_stats import group_stats
from swipesift.schema import has_label
from swipesift.sources.scratch import materialize
from swipesift.sources.splits import count_rows_per_split
from swipesift.sources.tables import create_local_df


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return each column's ``k`` most frequent non-null values and their shares.

    Ties are broken by string value.
    """
    aggs = {"n_rows": count("*")}
    counts = materialize(group_stats(df, columns, aggs).filter(isnotnull("key_value")))
    # Safe to broadcast: one row per column, regardless of table size.
    totals = counts.groupBy("key_name").agg(F.sum("n_rows").alias("n_filled"))
    # Spark also applies the rank limit before the shuffle, so each task sends k rows per column.
    frequency_window = Window.partitionBy("key_name").orderBy(
        desc("n_rows"), "key_value"
    )
    top_k_df = counts.withColumn("rank_no", row_number().over(frequency_window)).filter(
        col("rank_no") <= k
    )
    return top_k_df.join(broadcast(totals), "key_name").selectExpr(
        "key_name AS column_name",
        "rank_no",
        "key_value AS value_text",
        "n_rows",
        "n_rows / n_filled AS share",
    )


def compute_fraud_rates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key value's fraud rate and ``lift`` over the overall rate, using labelled rows."""
    labelled_df = df.filter(has_label())
    overall_rate = labelled_df.agg(avg("label")).first()[0]
    counts = group_stats(
        labelled_df, keys, {"n_rows": count("*"), "n_fraud": F.sum("label")}
    )
    fraud_rate = col("n_fraud") / col("n_rows")
    return counts.withColumns(
        {
            "fraud_rate": fraud_rate,
            "lift": try_divide(fraud_rate, lit(overall_rate).cast("double")),
        }
    )


def compute_drift(
    df: DataFrame, keys: Sequence[str], baseline: str, comparison_splits: Sequence[str]
) -> DataFrame:
    """Measure the drift in each key's distribution from the baseline to each comparison split.

    ``distance`` is the total variation distance. New values are those absent from the baseline.
    """
    split_sizes = count_rows_per_split(df)
    split_key_pairs = create_local_df(
        df.sparkSession,
        (
            (split, key, split_sizes.get(split, 0))
            for split, key in product(comparison_splits, keys)
        ),
        "split string, key_name string, split_rows long",
    )
    count_aggs = {
        split: count_if(col("split") == split)
        for split in (baseline, *comparison_splits)
    }
    counts = group_stats(df, keys, count_aggs).unpivot(
        ["key_name", baseline], list(comparison_splits), "split", "n_rows"
    )
    baseline_share = try_divide(col(baseline), lit(split_sizes.get(baseline, 0)))
    distance = F.sum(F.abs(baseline_share - try_divide("n_rows", "split_rows"))) / 2
    new_value_rows = when(col(baseline) == 0, col("n_rows")).otherwise(0)
    drift_metrics = (
        counts.join(broadcast(split_key_pairs), ["split", "key_name"])
        .groupBy("split", "key_name")
        .agg(
            when(distance > 1, 1.0).otherwise(distance).alias("distance"),
            count_if(new_value_rows > 0).alias("n_new_values"),
            try_divide(F.sum(new_value_rows), first("split_rows")).alias("new_share"),
        )
    )
    all_pairs_df = split_key_pairs.drop("split_rows").join(
        drift_metrics, ["split", "key_name"], "left"
    )
    return all_pairs_df.fillna(0, ["n_new_values"])
