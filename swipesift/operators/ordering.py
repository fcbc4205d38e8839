"""Order-dependent operations that avoid moving a whole group or table into one partition.

Rows are range-partitioned by group and then by sort order into ranges of roughly equal size. A
small group fits in one range, while a skewed group spans several. Window functions run over one
group's rows within one range, and results are combined across ranges using one summary row per
group and range.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    count,
    desc_nulls_last,
    first,
    from_json,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from swipesift.functions.numbers import null_to_zero
from swipesift.session import shuffle_partitions
from swipesift.sources.scratch import materialize
from swipesift.sources.tables import create_local_df

RANGE_ID = "_range"
_SAMPLES_PER_RANGE = 100
_MIN_ROWS_PER_RANGE = 2_000

SortKeys = Sequence[Column | str]


def cut_ranges(df: DataFrame, by: Sequence[str], order: SortKeys) -> DataFrame:
    """Range-partition the rows and add ``RANGE_ID``. Rows with equal sort keys share a range.

    Range boundaries are non-deterministic, so a query plan must use the result only once.
    """
    return df.repartitionByRange(*by, *order).withColumn(RANGE_ID, spark_partition_id())


def materialise_ranges(df: DataFrame, by: Sequence[str], order: SortKeys) -> DataFrame:
    """Materialise ``cut_ranges`` so the boundaries stay fixed across multiple reads."""
    return materialize(cut_ranges(df, by, order))


def _compute_range_boundaries(keys_df: DataFrame) -> list[str]:
    """Return JSON-encoded sort keys that split the rows evenly. They affect only partitioning."""
    spark = keys_df.sparkSession
    n_rows = keys_df.count()
    n_ranges = shuffle_partitions(spark)
    # Coalesce small ranges only if the session also coalesces shuffle partitions.
    if (
        spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        == "true"
    ):
        n_ranges = min(n_ranges, n_rows // _MIN_ROWS_PER_RANGE)
    if min(n_ranges, n_rows) < 2:
        return []
    sample_df = keys_df.sample(min(1.0, _SAMPLES_PER_RANGE * n_ranges / n_rows), seed=0)
    sorted_keys = sort_array(collect_list("key"))
    (sampled_keys,) = sample_df.agg(
        transform(sorted_keys, lambda key: to_json(key))
    ).first()
    return [sampled_keys[len(sampled_keys) * i // n_ranges] for i in range(1, n_ranges)]


def assign_range_ids(df: DataFrame, by: Sequence[str], order: SortKeys) -> DataFrame:
    """Add ``RANGE_ID`` without shuffling the rows.

    Computing the boundaries up front takes two extra passes over ``df``, so it should be a plain
    scan. All sort keys in ``order`` must be ascending.
    """
    fields = (
        col(column) if isinstance(column, str) else column for column in (*by, *order)
    )
    sort_key = struct(*(field.alias(f"part_{i}") for i, field in enumerate(fields)))
    keys_df = df.select(sort_key.alias("key"))
    boundaries = _compute_range_boundaries(keys_df)
    key_type = keys_df.schema["key"].dataType.toNullable()
    boundary_array = from_json(lit(f"[{','.join(boundaries)}]"), ArrayType(key_type))
    steps = [
        1 << power for power in reversed(range(max(len(boundaries), 1).bit_length()))
    ]

    def find_range_id(row_key: Column) -> Column:
        def bisect(index: Column, step: Column) -> Column:
            return when(
                get(boundary_array, index + step - 1) <= row_key, index + step
            ).otherwise(index)

        return aggregate(lit(steps), lit(0), bisect)

    # Pass the key as a lambda argument so it is built and cast once, not at every binary search step.
    return df.withColumn(
        RANGE_ID, transform(array(sort_key.cast(key_type)), find_range_id)[0]
    )


def shuffle_into_ranges(df: DataFrame, by: Sequence[str], order: SortKeys) -> DataFrame:
    """Apply ``assign_range_ids`` and move each range to its own partition in a single shuffle."""
    return repartition_by_range_id(assign_range_ids(df, by, order))


def repartition_by_range_id(ranged_df: DataFrame) -> DataFrame:
    """Move each range to its own partition; hash partitioning would put several in the same one."""
    return ranged_df.repartitionById(
        shuffle_partitions(ranged_df.sparkSession), col(RANGE_ID)
    )


def preceding_rows_window(partition_cols: Sequence[str], order: SortKeys) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def add_running_aggregates(
    ranged_df: DataFrame,
    by: Sequence[str],
    order: SortKeys,
    columns: Sequence[str],
    agg_func: Callable[[str], Column],
) -> DataFrame:
    """Add ``<column>_before`` over a group's preceding rows and ``<column>_total`` over the group.

    ``ranged_df`` must come from ``materialise_ranges``, and ``agg_func`` must be able to merge its
    own partial results, as sum and max do. Each group gets a seed row in each of its ranges that
    summarises the earlier ranges, so no join is needed regardless of the number of groups.
    """
    range_totals = ranged_df.groupBy(RANGE_ID, *by).agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    prior_ranges_window = preceding_rows_window(by, [RANGE_ID])
    all_ranges_window = prior_ranges_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    seed_rows = range_totals.select(
        RANGE_ID,
        *by,
        lit(True).alias("_opening"),
        *(
            agg_func(name).over(all_ranges_window).alias(f"{name}_total")
            for name in columns
        ),
        *(agg_func(name).over(prior_ranges_window).alias(name) for name in columns),
    )
    prior_window = preceding_rows_window(
        [RANGE_ID, *by], [desc_nulls_last("_opening"), *order]
    )
    running_aggs = {
        f"{name}_before": agg_func(name).over(prior_window) for name in columns
    }
    running_aggs |= {
        f"{name}_total": first(f"{name}_total").over(prior_window) for name in columns
    }
    seeded_df = repartition_by_range_id(
        ranged_df.unionByName(seed_rows, allowMissingColumns=True)
    )
    return (
        seeded_df.withColumns(running_aggs)
        .filter(isnull("_opening"))
        .drop("_opening", RANGE_ID)
    )


def add_running_sums(
    df: DataFrame, by: Sequence[str], order: SortKeys, columns: Sequence[str]
) -> DataFrame:
    """Add each column's sum over preceding rows (``<column>_before``) and the group (``<column>_total``)."""
    sums_df = add_running_aggregates(
        materialise_ranges(df, by, order), by, order, columns, F.sum
    )
    return sums_df.withColumns(
        {f"{name}_before": null_to_zero(f"{name}_before") for name in columns}
    )


def add_row_numbers(df: DataFrame, order: SortKeys) -> tuple[DataFrame, int]:
    """Return the DataFrame with a consecutive, 1-based ``row_no``, along with its row count.

    ``order`` must be unique. One count per range is collected, and the rows are shuffled once.
    """
    indexed_df = materialize(
        cut_ranges(df, (), order)
        .sortWithinPartitions(*order)
        .withColumn("_counter", monotonically_increasing_id())
    )
    range_stats = (
        indexed_df.groupBy(RANGE_ID).agg(F.min("_counter"), count("*")).collect()
    )
    offsets, n_rows = [], 0
    for range_id, first_counter, range_size in sorted(range_stats):
        offsets.append((range_id, n_rows + 1 - first_counter))
        n_rows += range_size
    offsets_df = create_local_df(
        df.sparkSession, offsets, f"{RANGE_ID} int, _shift long"
    )
    numbered_df = indexed_df.join(broadcast(offsets_df), RANGE_ID).withColumn(
        "row_no", col("_counter") + col("_shift")
    )
    return numbered_df.drop(RANGE_ID, "_counter", "_shift"), n_rows
