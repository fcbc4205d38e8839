"""Per-cardholder timeline features: first and last purchase times and gaps between purchases.

A *segment* is a partial aggregate over consecutive rows of one cardholder. A single row is a
segment, and adjacent segments merge into a longer one. The same merge logic handles both a
skewed key that spans range partitions and the micro-batches of a stream.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    last,
    row_number,
    struct,
)

from swipesift.functions.numbers import null_to_zero, ratio_or_zero, zscore
from swipesift.operators.group_stats import mean_std_aggregates
from swipesift.operators.lookup import Lookup, attach, join_null_safe
from swipesift.operators.ordering import (
    RANGE_ID,
    SortKeys,
    preceding_rows_window,
    shuffle_into_ranges,
)
from swipesift.schema import ROW_ID, input_order
from swipesift.sources.scratch import materialize

# Features derived from a row's time ``t`` and its cardholder's ``compute_timeline_stats`` output.
TIMELINE_COLUMNS = {
    "first_time": "first_time",
    "last_time": "last_time",
    "rel_last_time": "rel_last_time",
    "loctm": "t - first_time",
    "neg_loctm": "last_time - t",
    "prev_loctm": "prev_loctm",
    "loctm_span": "loctm_span",
}
# Only these columns depend on row order.
GAP_COLUMNS = ("prev_loctm", "loctm_span")

# Maps each segment column to (expression for a single row, aggregate for merging segments).
# ``bridge`` is the gap between the previous segment's last row and this segment's first row.
SEGMENT_COLUMNS = {
    "n_rows": ("1L", "sum(n_rows)"),
    "first_seq": ("seq", "min(first_seq)"),
    "last_seq": ("seq", "max(last_seq)"),
    "first_time": ("t", "min(first_time)"),
    "last_time": ("t", "max(last_time)"),
    "head_t": ("t", "min_by(head_t, place)"),
    "tail_t": ("t", "max_by(tail_t, place)"),
    "tail_gap": (
        "CAST(NULL AS BIGINT)",
        "max_by(IF(n_rows = 1, bridge, tail_gap), place)",
    ),
    "gap_sum": ("0L", "sum(gap_sum + coalesce(bridge, 0))"),
    "n_gaps": ("0L", "sum(n_gaps) + count(bridge)"),
}


def chronological_order() -> SortKeys:
    """Return sort keys that order by purchase time and break ties by input order."""
    return [col("t"), *input_order()]


def merge_segments(
    segments: DataFrame, group_keys: Sequence[str], order: SortKeys
) -> DataFrame:
    """Merge each group's segments, sorted by ``order``, into a single segment."""
    window = Window.partitionBy(*group_keys).orderBy(*order)
    ranked_segments = segments.withColumns(
        {
            "bridge": col("head_t") - lag("tail_t").over(window),
            "place": row_number().over(window),
        }
    )
    aggregates = (
        expr(f"{sql} AS {name}") for name, (_, sql) in SEGMENT_COLUMNS.items()
    )
    return ranked_segments.groupBy(*group_keys).agg(*aggregates)


def aggregate_entity_segments(df: DataFrame, entity: str, order: SortKeys) -> DataFrame:
    """Aggregate each entity's rows into one segment. Gaps adjacent to a null ``t`` are null."""
    row_segments = shuffle_into_ranges(df, [entity], order).selectExpr(
        "*", *(f"{sql} AS {name}" for name, (sql, _) in SEGMENT_COLUMNS.items())
    )
    range_segments = merge_segments(row_segments, [RANGE_ID, entity], order)
    return merge_segments(range_segments, [entity], [RANGE_ID])


def compute_timeline_stats(segments: DataFrame, entity: str) -> DataFrame:
    """Compute the active period, last gap (``prev_loctm``) and mean gap (``loctm_span``)."""
    return segments.selectExpr(
        entity,
        "n_rows",
        "first_time",
        "last_time",
        "last_time - first_time AS rel_last_time",
        "coalesce(tail_gap, 0) AS prev_loctm",
        "coalesce(try_divide(gap_sum, n_gaps), 0) AS loctm_span",
    )


def _lookup_with_key_counts(stats: DataFrame, entity: str) -> Lookup:
    lookup = Lookup.compute(stats, entity)
    return replace(lookup, table=lookup.table.drop("n_rows"), key_rows=lookup.table)


def build_period_lookup(df: DataFrame, entity: str = "chid") -> Lookup:
    """Build a timeline lookup without ``GAP_COLUMNS``, which avoids shuffling individual rows."""
    periods = df.groupBy(entity).agg(
        count("*").alias("n_rows"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )
    duration = col("last_time") - col("first_time")
    return _lookup_with_key_counts(
        periods.withColumn("rel_last_time", duration), entity
    )


def build_timeline_lookup(
    df: DataFrame, entity: str = "chid", chronological: bool = False
) -> Lookup:
    """Build a per-entity timeline lookup. Gaps follow input order unless ``chronological``."""
    order = chronological_order() if chronological else input_order()
    segments = aggregate_entity_segments(df.select(*ROW_ID, entity, "t"), entity, order)
    return _lookup_with_key_counts(compute_timeline_stats(segments, entity), entity)


def add_timeline_features(df: DataFrame, entity: str = "chid") -> DataFrame:
    """Add the ``TIMELINE_COLUMNS``, replacing any time-of-day ``loctm`` with the relative time."""
    base_df = df.drop("loctm")
    return attach(base_df, build_timeline_lookup(base_df, entity)).selectExpr(
        *base_df.columns,
        *(f"{sql} AS {name}" for name, sql in TIMELINE_COLUMNS.items()),
    )


def add_chronological_gaps(df: DataFrame, entity: str = "chid") -> DataFrame:
    """Return each row's ``gap`` since the previous purchase and its entity's last and mean gap."""
    base_df = df.select(*ROW_ID, entity, "t")
    order = chronological_order()
    segment_keys = [RANGE_ID, entity]
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
    segment_window = Window.partitionBy(*segment_keys).orderBy(*order)
    full_segment_window = segment_window.rowsBetween(*unbounded)

    def build_gap_stats(
        first_col: str, last_col: str, n_times: Column, gap: Column, window: WindowSpec
    ) -> Column:
        aggregates = {
            "first": F.min(first_col),
            "last": F.max(last_col),
            "n": n_times,
            "gap": last(gap),
        }
        return struct(
            *(agg.over(window).alias(name) for name, agg in aggregates.items())
        )

    # Rows with a null time sort first, so they never fall between two purchases.
    segment_gaps_df = materialize(
        shuffle_into_ranges(base_df, [entity], order)
        .withColumn("gap", col("t") - lag("t").over(segment_window))
        .withColumn("opens", row_number().over(segment_window) == 1)
        .withColumn(
            "own",
            build_gap_stats("t", "t", count("t"), col("gap"), full_segment_window),
        )
    )
    preceding_window = preceding_rows_window([entity], [RANGE_ID])
    entity_window = preceding_window.rowsBetween(*unbounded)
    last_gap = coalesce("own.gap", col("own.last") - col("t_before"))
    # Only entities that span a range boundary need other segments: at most two rows per range.
    boundary_stats = (
        segment_gaps_df.filter("opens")
        .withColumn("t_before", F.max("own.last").over(preceding_window))
        .withColumn(
            "whole",
            build_gap_stats(
                "own.first", "own.last", F.sum("own.n"), last_gap, entity_window
            ),
        )
        .withColumn("n_pieces", count("*").over(entity_window))
        .filter("n_pieces > 1")
        .select(*segment_keys, "t_before", "whole")
    )
    stats = coalesce("whole", "own")
    return join_null_safe(
        segment_gaps_df, broadcast(boundary_stats), segment_keys, "left"
    ).select(
        *base_df.columns,
        coalesce("gap", col("t") - coalesce("t_before", "t")).alias("gap"),
        null_to_zero(stats["gap"]).alias("last_gap"),
        ratio_or_zero(stats["last"] - stats["first"], stats["n"] - 1).alias("mean_gap"),
    )


def find_amount_outliers(
    df: DataFrame, entity: str = "chid", z_threshold: float = 3.0
) -> DataFrame:
    """Return rows whose amount is over ``z_threshold`` standard deviations from the entity mean."""
    aggregates = {**mean_std_aggregates("conam"), "first_time": F.min("t")}
    entity_stats = df.groupBy(entity).agg(
        *(agg.alias(name) for name, agg in aggregates.items())
    )
    joined_df = attach(
        df, Lookup.compute(entity_stats.filter("conam_std > 0"), entity), how="inner"
    )
    amount_columns = ("conam", "conam_mean", "conam_std")
    return joined_df.select(
        *ROW_ID,
        "txkey",
        entity,
        *amount_columns,
        zscore(*map(col, amount_columns)).alias("zscore"),
        (col("t") - col("first_time")).alias("since_first"),
    ).filter(F.abs("zscore") > z_threshold)
