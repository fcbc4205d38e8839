"""Exact distributions of many numeric columns at once.

Most statistics are derived from ``value_counts``. Feature values repeat heavily, so that table is
far smaller than the source data, and a hot value takes up only one row.
"""

from collections.abc import Mapping, Sequence
from itertools import zip_longest

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    first,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from swipesift.functions.numbers import null_to_zero, round_array
from swipesift.operators.block_counts import count_values_by_range
from swipesift.operators.ordering import (
    RANGE_ID,
    assign_range_ids,
    repartition_by_range_id,
    preceding_rows_window,
)
from swipesift.operators.reshape import (
    COLUMNS_PER_SCAN,
    doubles_sql,
    restore_column_names,
    unpivot_values,
    union_all,
    unpivot_in_batches,
)
from swipesift.sources.scratch import materialize
from swipesift.sources.tables import create_local_df

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    decimals: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count ``n_rows``, ``n_fraud`` and ``n_legit`` per ``column_no`` and ``value``, null included.

    Delegates to ``count_values_by_range`` unless ``by`` adds grouping columns.
    """
    if not by:
        return count_values_by_range(df, columns, decimals)
    count_exprs = [
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(label = 1) AS n_fraud"),
        F.expr("count_if(label = 0) AS n_legit"),
    ]
    # Aggregate each column batch separately so its scan and count share one codegen stage.
    return union_all(
        batch_df.groupBy(*by, "column_no", "value").agg(*count_exprs)
        for batch_df in unpivot_in_batches(df, columns, [*by, "label"], decimals)
    )


def _finite_value() -> Column:
    return when(F.abs("value") < float("inf"), col("value"))


def describe(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's counts, range and moments from its ``value_counts``.

    The counts are read twice, first for the means, to avoid precision loss in the higher moments.
    They do not need to be materialized, since both reads reuse the same shuffle.
    Infinite values are counted in ``n_infinite`` and excluded from all other statistics.
    """
    value, weight = _finite_value(), col("n_rows")

    def count_where(condition: Column) -> Column:
        return null_to_zero(F.sum(when(condition, weight)))

    n_values = count_where(value.isNotNull())
    varies = F.min(value) < F.max(value)
    mean = when(varies, F.sum(weight * value) / n_values).otherwise(F.min(value))
    width = (F.max(value) - F.min(value)).alias("width")
    # Safe to broadcast: one row per column, regardless of table size.
    means = broadcast(counts.groupBy("column_no").agg(mean.alias("mean"), width))
    # Scale deviations by the value range so that their powers do not overflow for huge values.
    deviation = try_divide(value - col("mean"), col("width"))
    m2, m3, m4 = (F.sum(weight * F.pow(deviation, k)) / n_values for k in (2, 3, 4))
    std = first("width") * sqrt(m2 * n_values / (n_values - 1))
    count_exprs = {
        "n_values": n_values,
        "n_missing": count_where(isnull("value")),
        "n_infinite": count_where(F.abs("value") == float("inf")),
        "n_distinct": count(value),
        "n_zero": count_where(value == 0),
        "n_negative": count_where(value < 0),
    }
    stat_exprs = {
        **count_exprs,
        "min_value": F.min(value),
        "max_value": F.max(value),
        "sum_value": F.sum(weight * value),
        "mean_value": first("mean"),
        "std_value": when(varies, std).when(n_values > 1, 0.0),
        "skewness": when(varies, try_divide(m3, F.pow(m2, 1.5))),
        "kurtosis": when(varies, try_divide(m4, m2 * m2) - 3),
    }
    stats = (
        counts.join(means, "column_no")
        .groupBy("column_no")
        .agg(*(expr.alias(name) for name, expr in stat_exprs.items()))
    )
    return restore_column_names(stats, columns).fillna(0, list(count_exprs))


def top_k_values(counts: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Return each column's ``k`` most frequent values from materialized ``value_counts``.

    Ties are broken in favour of the smaller value.
    """
    non_null = counts.filter(isnotnull("value"))
    # Safe to broadcast: one row per column, regardless of table size.
    totals = broadcast(
        non_null.groupBy("column_no").agg(F.sum("n_rows").alias("n_values"))
    )
    rank = row_number().over(
        Window.partitionBy("column_no").orderBy(desc("n_rows"), "value")
    )
    top_k = non_null.withColumn("rank_no", rank).filter(col("rank_no") <= k)
    named = restore_column_names(top_k.join(totals, "column_no"), columns).dropna(
        subset="rank_no"
    )
    return named.selectExpr(
        "feature", "rank_no", "value", "n_rows", "n_rows / n_values AS share"
    )


def _quantile(fraction: float) -> Column:
    position = (col("n_rows_total") - 1) * fraction

    def value_at(index: Column) -> Column:
        return F.max(when(col("n_rows_before") <= index, col("value")))

    lower = value_at(floor(position))
    upper = value_at(ceil(position))
    return least(lower + (upper - lower) * first(position - floor(position)), upper)


def compute_quantiles(
    counts: DataFrame,
    columns: Sequence[str],
    fractions: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Compute exact, interpolated quantiles from materialized ``value_counts``.

    Rows are first counted per value range, and only ranges that contain a quantile are sorted, so
    no task has to hold an entire column.
    """
    non_null = counts.filter(isnotnull("value")).select("column_no", "value", "n_rows")
    values = assign_range_ids(non_null, ["column_no"], ["value"])
    range_keys = [RANGE_ID, "column_no"]
    sizes = values.groupBy(*range_keys).agg(F.sum("n_rows").alias("size"))
    ranges = sizes.withColumns(
        {
            "start": null_to_zero(
                F.sum("size").over(preceding_rows_window(["column_no"], [RANGE_ID]))
            ),
            "n_rows_total": F.sum("size").over(Window.partitionBy("column_no")),
        }
    )

    def is_in_range(fraction: Column) -> Column:
        position = (col("n_rows_total") - 1) * fraction
        start = col("start")
        return (ceil(position) >= start) & (floor(position) < start + col("size"))

    target_ranges = materialize(
        ranges.filter(exists(lit(list(fractions.values())), is_in_range))
    )
    n_before = col("start") + null_to_zero(
        F.sum("n_rows").over(preceding_rows_window(range_keys, ["value"]))
    )
    candidates = repartition_by_range_id(
        values.join(broadcast(target_ranges), range_keys)
    )
    ranked = candidates.withColumn("n_rows_before", n_before)
    quantiles = ranked.groupBy("column_no").agg(
        first("n_rows_total").alias("n_values"),
        *(_quantile(fraction).alias(name) for name, fraction in fractions.items()),
    )
    return restore_column_names(quantiles, columns).fillna(0, ["n_values"])


def _collect_column_bounds(
    df: DataFrame, columns: Sequence[str], decimals: int | None
) -> list[tuple]:
    """Return ``(column_no, min, max)`` over the finite values of each column that has any.

    Rounding is monotonic, so only the bounds are rounded, and the data is never unpivoted.
    """
    raw_bounds = []
    for start in range(0, len(columns), COLUMNS_PER_SCAN):
        exprs = doubles_sql(df, columns[start : start + COLUMNS_PER_SCAN], None)
        finite_df = df.selectExpr(
            *(
                f"IF(abs({sql}) < DOUBLE('inf'), {sql}, NULL) AS c{i}"
                for i, sql in enumerate(exprs)
            )
        )
        bound_exprs = (
            f"{agg}({name})" for name in finite_df.columns for agg in ("min", "max")
        )
        raw_bounds += finite_df.selectExpr(*bound_exprs).first()
    bounds = np.array(raw_bounds, dtype=float).reshape(-1, 2)
    bounds = bounds if decimals is None else round_array(bounds, decimals)
    return [
        (i, lo, hi) for i, (lo, hi) in enumerate(bounds.tolist()) if not np.isnan(lo)
    ]


def compute_histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int = 50, decimals: int | None = None
) -> DataFrame:
    """Count rows and frauds per equal-width bin, including empty bins.

    A constant column has a single bin.
    """
    cells = unpivot_values(df, columns, ["label"], decimals)
    counts = cells.selectExpr(
        "column_no", "value", "1L AS n_rows", "BIGINT(label = 1) AS n_fraud"
    )
    return histograms_from_counts(
        counts, columns, n_bins, _collect_column_bounds(df, columns, decimals)
    )


def histograms_from_counts(
    counts: DataFrame,
    columns: Sequence[str],
    n_bins: int = 50,
    bounds: list[tuple] | None = None,
) -> DataFrame:
    """Like ``compute_histograms``, but from materialized ``value_counts``, saving two full scans.

    The counts are read only once if ``bounds`` gives each column's number and finite min and max.
    """
    finite_counts = counts.filter(_finite_value().isNotNull())
    if bounds is None:
        bounds = (
            finite_counts.groupBy("column_no")
            .agg(F.min("value"), F.max("value"))
            .collect()
        )
    ranges = create_local_df(
        counts.sparkSession,
        ((column_no, columns[column_no], lo, hi - lo) for column_no, lo, hi in bounds),
        "column_no int, feature string, lo double, width double",
    )
    last_bin = when(col("width") > 0, n_bins - 1).otherwise(0)
    scaled = try_divide(n_bins * (col("value") - col("lo")), col("width"))
    bin_counts = (
        finite_counts.join(broadcast(ranges), "column_no")
        .groupBy(
            "column_no", least(floor(scaled), last_bin).cast("int").alias("bin_no")
        )
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_fraud").alias("n_fraud"))
    )
    bins = ranges.withColumn("bin_no", explode(sequence(lit(0), last_bin)))
    return bins.join(bin_counts, ["column_no", "bin_no"], "left").selectExpr(
        "feature",
        "bin_no",
        f"lo + bin_no * width / {n_bins} AS bin_low",
        f"lo + (bin_no + 1) * width / {n_bins} AS bin_high",
        "coalesce(n_rows, 0) AS n_rows",
        "coalesce(n_fraud, 0) AS n_fraud",
    )


def summarise_views(
    df: DataFrame, views: Mapping[str, Sequence[str]], decimals: int
) -> DataFrame:
    """Report the size, null cells and duplicate rows per ``view``, a named set of numeric columns.

    Views are padded to the same width so that one aggregation finds the distinct rows of them all.
    """
    cell_cols = [f"cell_{i}" for i in range(max(map(len, views.values())))]

    def pad_view(view_no: int, columns: Sequence[str]) -> DataFrame:
        cells = zip_longest(
            doubles_sql(df, columns, decimals), cell_cols, fillvalue="0D"
        )
        return df.selectExpr(
            f"{view_no} AS view_no", *(f"{sql} AS {name}" for sql, name in cells)
        )

    stacked = union_all(
        pad_view(view_no, columns) for view_no, columns in enumerate(views.values())
    )
    n_nulls = " + ".join(f"CAST({name} IS NULL AS INT)" for name in cell_cols)
    totals = (
        stacked.groupBy("view_no", *cell_cols)
        .agg(count("*").alias("copies"))
        .groupBy("view_no")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.expr(f"sum(copies * ({n_nulls}))").alias("n_missing_cells"),
            F.sum(col("copies") - 1).alias("n_duplicate_rows"),
        )
    )
    view_metadata = create_local_df(
        df.sparkSession,
        ((view_no, name, len(views[name])) for view_no, name in enumerate(views)),
        "view_no int, view string, n_columns int",
    )
    return (
        view_metadata.join(totals, "view_no", "left")
        .fillna(0)
        .selectExpr(
            "view",
            "n_rows",
            "n_columns",
            "n_missing_cells",
            "try_divide(n_missing_cells, n_rows * n_columns) AS missing_share",
            "n_duplicate_rows",
        )
    )
