"""Features derived from precomputed (frozen) statistics, for use at serving time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from swipesift.functions.numbers import null_to_zero, zscore
from swipesift.operators.group_stats import (
    StatsLookup,
    group_stats,
    mean_std_aggregates,
)

_STATS = ("n_rows", "conam_mean", "conam_std")


def compute_frozen_stats(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the row count and the amount's mean and standard deviation per key value."""
    return group_stats(
        history_df, keys, {"n_rows": count("*"), **mean_std_aggregates("conam")}
    )


def get_frozen_feature_names(keys: Sequence[str]) -> list[str]:
    return [
        f"{key}_{suffix}"
        for key in keys
        for suffix in ("count", "conam_mean", "conam_dev")
    ]


def with_frozen_features(
    df: DataFrame, stats_lookup: StatsLookup, keys: Sequence[str]
) -> DataFrame:
    """Add each key's count, mean amount and z-score using historical statistics.

    Input rows do not affect each other's features.
    """
    feature_exprs = {}
    for key in keys:
        n_rows, mean, std = (col(f"{key}_{stat}") for stat in _STATS)
        feature_exprs[f"{key}_count"] = null_to_zero(n_rows)
        feature_exprs[f"{key}_conam_dev"] = zscore(col("conam"), mean, std)
    enriched_df = stats_lookup.attach_to(df, dict.fromkeys(keys, _STATS), together=True)
    return enriched_df.withColumns(feature_exprs).select(
        *df.columns, *get_frozen_feature_names(keys)
    )
