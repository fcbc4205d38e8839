"""Backward-looking features: point-in-time statistics and trailing window aggregates per key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
)

from swipesift.functions import moments
from swipesift.functions.clock import floor_to_period
from swipesift.functions.numbers import null_to_zero, zscore
from swipesift.operators.group_stats import GROUP, StatsLookup, group_stats
from swipesift.operators.lookup import join_null_safe
from swipesift.operators.ordering import (
    RANGE_ID,
    SortKeys,
    preceding_rows_window,
    shuffle_into_ranges,
)
from swipesift.operators.reshape import stack_keys
from swipesift.schema import ROW_ID
from swipesift.sources.scratch import materialize


def _with_cumulative_stats(
    partial_aggs: DataFrame, prior_window: WindowSpec
) -> DataFrame:
    cumulative_window = prior_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shifted_sums = moments.shifted_sum_aggregates(col("amounts"), col("_pivot"))
    running_aggs = {**shifted_sums, "past_rows": F.sum("n_rows")}
    return (
        partial_aggs.withColumn(
            "_pivot", first("amounts.mean", ignorenulls=True).over(cumulative_window)
        )
        .withColumns(
            {name: agg.over(prior_window) for name, agg in running_aggs.items()}
        )
        .withColumn("past", moments.summary_from_sums(col("_pivot")))
        .drop("_pivot", *shifted_sums)
    )


def add_prior_stats(
    partial_aggs: DataFrame, by: Sequence[str], order: SortKeys
) -> DataFrame:
    """Aggregate ``amounts`` and ``n_rows`` over a group's preceding rows as ``past`` and ``past_rows``."""
    partition_cols = [RANGE_ID, *by]
    is_last = lead(lit(False), 1, True).over(
        Window.partitionBy(*partition_cols).orderBy(*order)
    )
    ranged_df = shuffle_into_ranges(partial_aggs, by, order).withColumn(
        "_is_last", is_last
    )
    local_stats = materialize(
        _with_cumulative_stats(ranged_df, preceding_rows_window(partition_cols, order))
    )

    range_totals = local_stats.filter("_is_last").select(
        *partition_cols,
        moments.merge(col("past"), col("amounts")).alias("amounts"),
        (null_to_zero("past_rows") + col("n_rows")).alias("n_rows"),
    )
    # Only groups that span a range boundary have carryover, so there is at most one row per range.
    carryover_df = (
        _with_cumulative_stats(range_totals, preceding_rows_window(by, [RANGE_ID]))
        .filter(isnotnull("past_rows"))
        .selectExpr(*partition_cols, "past AS _carried", "past_rows AS _carried_rows")
    )
    merged_stats = {
        "past": moments.merge(col("_carried"), col("past")),
        "past_rows": null_to_zero("_carried_rows") + null_to_zero("past_rows"),
    }
    joined_df = join_null_safe(
        local_stats, broadcast(carryover_df), partition_cols, "left"
    )
    return joined_df.withColumns(merged_stats).select(
        *partial_aggs.columns, *merged_stats
    )


def _aggregate_per_second(df: DataFrame, keys: Sequence[str], **aggs) -> DataFrame:
    """Aggregate to one row per key value and second, so duplicate rows cannot skew later stages."""
    timestamped_df = df.filter(isnotnull("t"))
    return group_stats(timestamped_df, keys, {"n_rows": count("*"), **aggs}, per=["t"])


def _compute_range_carryover(local_stats: DataFrame) -> DataFrame:
    """Compute the statistics that the first group of each range carries over from earlier ranges.

    A range boundary can split rows with the same timestamp, so ``opening`` holds the carryover for
    rows at the range's ``first_t``, and ``later`` holds it for all subsequent timestamps.
    """
    sort_key = struct(struct(*GROUP).alias("group"), "t")
    bound_aggs = F.min(sort_key).alias("head"), F.max(sort_key).alias("tail")
    range_bounds = materialize(local_stats.groupBy(RANGE_ID).agg(*bound_aggs))
    amount_summary = moments.summarise("amount").alias("amounts")
    last_group_stats = (
        local_stats.join(broadcast(range_bounds), RANGE_ID)
        .filter(sort_key["group"] == col("tail.group"))
        .groupBy(col(RANGE_ID).alias("turn"), *GROUP, expr("t = tail.t AS closes"))
        .agg(F.max("t").alias("t"), count("*").alias("n_rows"), amount_summary)
    )
    tiebreaker_sql = f"explode(array(-1D, {RANGE_ID} - 0.5D)) AS turn"
    range_starts = range_bounds.selectExpr(
        RANGE_ID, "head.group.*", "head.t", tiebreaker_sql
    )
    partial_aggs = last_group_stats.unionByName(range_starts, allowMissingColumns=True)
    prior_stats = _with_cumulative_stats(
        partial_aggs, preceding_rows_window(GROUP, ["t", "turn"])
    ).filter(isnotnull(RANGE_ID))
    carryover = struct("past", "past_rows")
    return prior_stats.groupBy(RANGE_ID, *GROUP).agg(
        F.min("t").alias("first_t"),
        min_by(carryover, "turn").alias("opening"),
        max_by(carryover, "turn").alias("later"),
    )


def add_point_in_time_features(
    df: DataFrame, keys: Sequence[str], amount_col: str = "conam"
) -> DataFrame:
    """Compute, per key, the count and mean amount of strictly earlier rows and a z-score against them.

    Amounts are range-partitioned by key and time, then the results are shuffled back by source row.
    """
    row_id = monotonically_increasing_id().alias("_row")
    indexed_df = materialize(
        df.select(row_id, *dict.fromkeys([*ROW_ID, "t", *keys, amount_col]))
    )
    stacked_df = stack_keys(indexed_df.filter(isnotnull("t")), keys)
    amounts_df = stacked_df.select(
        "_row", *GROUP, "t", col(amount_col).cast("double").alias("amount")
    )
    partition_cols = [RANGE_ID, *GROUP]
    partial_aggs = shuffle_into_ranges(amounts_df, GROUP, ["t", "_row"]).withColumns(
        {"amounts": moments.summarise_value(col("amount")), "n_rows": lit(1)}
    )
    prior_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("t")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    local_stats = materialize(
        _with_cumulative_stats(partial_aggs, prior_window).drop("amounts", "n_rows")
    )

    carryover_df = broadcast(materialize(_compute_range_carryover(local_stats)))
    carryover = expr("IF(t = first_t, opening, later)")
    prior_stats = join_null_safe(
        local_stats, carryover_df, partition_cols, "left"
    ).withColumns(
        {
            "past": moments.merge(carryover["past"], col("past")),
            "count": null_to_zero(carryover["past_rows"]) + null_to_zero("past_rows"),
        }
    )
    amount_zscore = zscore(col("amount"), col("past.mean"), moments.std(col("past")))
    key_stats = prior_stats.select(
        "_row", "key_name", "count", "past.mean", amount_zscore.alias("dev")
    )
    features = {
        f"{key}_past_{name}": F.max(when(col("key_name") == key, col(name)))
        for key in keys
        for name in ("count", "mean", "dev")
    }
    features |= {
        f"{key}_past_count": null_to_zero(features[f"{key}_past_count"]) for key in keys
    }
    output_aggs = {
        name: first(name, ignorenulls=True) for name in (*ROW_ID, "t")
    } | features
    return (
        indexed_df.select("_row", *ROW_ID, "t")
        .unionByName(key_stats, allowMissingColumns=True)
        .repartition("_row")
        .groupBy("_row")
        .agg(*(agg.alias(name) for name, agg in output_aggs.items()))
        .drop("_row")
    )


def _with_trailing_sums(
    per_second_df: DataFrame, window_seconds: int, sum_cols: Mapping[str, str]
) -> DataFrame:
    """Add sums over ``(t - window_seconds, t]``; ``sum_cols`` maps output names to input columns.

    Time is bucketed into periods of one window length, so each window is a prefix of its own period
    plus a suffix of the previous one. The two running sums take linear time, need no subtraction,
    and run over partitions with at most two rows per second.
    """
    exploded_df = per_second_df.select(
        "*", explode(lit([0, window_seconds])).alias("_delay")
    ).withColumns(
        {
            "_period": floor_to_period(col("t"), window_seconds) + col("_delay"),
            "_offset": pmod("t", lit(window_seconds)),
        }
    )
    period_window = Window.partitionBy(*GROUP, "_period")
    prefix_window = period_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, 0
    )
    suffix_window = period_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    is_current_period = col("_delay") == 0
    trailing_sums = {
        name: null_to_zero(
            F.sum(when(is_current_period, col(column))).over(prefix_window)
        )
        + null_to_zero(F.sum(when(~is_current_period, col(column))).over(suffix_window))
        for name, column in sum_cols.items()
    }
    return (
        exploded_df.withColumns(trailing_sums)
        .filter(is_current_period)
        .select(*per_second_df.columns, *sum_cols)
    )


def add_trailing_features(
    df: DataFrame,
    keys: Sequence[str],
    windows: Mapping[str, int],
    amount_col: str = "conam",
) -> DataFrame:
    """Compute each row's trailing row count and total amount per key and window.

    ``windows`` maps names to lengths in seconds. Each window includes the row's own second.
    Rows with a null timestamp get null features.
    """
    per_second_df = _aggregate_per_second(df, keys, total=F.sum(amount_col))
    stat_names = []
    for name, window_seconds in windows.items():
        sum_cols = {f"{name}_count": "n_rows", f"{name}_{amount_col}": "total"}
        per_second_df = _with_trailing_sums(per_second_df, window_seconds, sum_cols)
        stat_names += sum_cols
    lookup = StatsLookup.compute(per_second_df.drop("n_rows", "total"), per=["t"])
    joined_df = lookup.attach_to(df, dict.fromkeys(keys, stat_names))
    return joined_df.select(
        *ROW_ID, "t", *(f"{key}_{stat}" for key in keys for stat in stat_names)
    )
