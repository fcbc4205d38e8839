"""Grouped statistics for many keys, computed in one pass and joined back to the rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, when

from swipesift.functions import moments
from swipesift.functions.numbers import null_to_zero
from swipesift.operators.lookup import Lookup, attach, attach_together, total_bytes
from swipesift.operators.reshape import stack_keys
from swipesift.schema import FLAGS, SPARSE_COLUMNS
from swipesift.sources.scratch import materialize

GROUP = ("key_name", "key_value")


def count_aggregates(
    nullable: Sequence[str] = SPARSE_COLUMNS, flags: Sequence[str] = FLAGS
) -> dict[str, Column]:
    """Return the additive aggregates: row count, null counts and flag sums."""
    return {
        "n_rows": count("*"),
        **{f"{name}_nulls": expr(f"count(*) - count(`{name}`)") for name in nullable},
        **{f"{name}_sum": expr(f"coalesce(sum(`{name}`), 0)") for name in flags},
    }


def mean_std_aggregates(column: str, prefix: str | None = None) -> dict[str, Column]:
    """Return aggregates for a column's mean and sample standard deviation."""
    prefix = prefix or column
    return {
        f"{prefix}_mean": moments.stable_mean(column),
        f"{prefix}_std": moments.stable_std(column),
    }


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    per: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` per ``key_name`` and ``key_value``, treating null as its own group.

    All keys share one scan and one shuffle, and hot keys are partially aggregated before shuffling.
    ``per`` lists additional grouping columns.
    """
    aggregates = (measure.alias(name) for name, measure in measures.items())
    return stack_keys(df, keys).groupBy(*GROUP, *per).agg(*aggregates)


def compute_mergeable_stats(
    df: DataFrame, keys: Sequence[str], amount_col: str = "conam"
) -> DataFrame:
    """Compute per-group counts and an ``amounts`` summary that can be updated incrementally."""
    return group_stats(
        df, keys, {**count_aggregates(), "amounts": moments.summarise(amount_col)}
    )


def merge_stored_stats(joined_stats: DataFrame) -> DataFrame:
    """Merge the nullable ``stored`` struct into each row's ``compute_mergeable_stats`` columns."""
    counts = {
        name: col(name) + null_to_zero(f"stored.{name}") for name in count_aggregates()
    }
    amounts = moments.merge(col("stored.amounts"), col("amounts"))
    return joined_stats.withColumns({**counts, "amounts": amounts})


def finalise_stats(
    stats: DataFrame, *extra_cols: Column, amount_col: str = "conam"
) -> DataFrame:
    """Expand the ``compute_mergeable_stats`` summary into mean and standard deviation columns."""
    n_rows, *totals = count_aggregates()
    return stats.select(
        *GROUP,
        n_rows,
        col("amounts.mean").alias(f"{amount_col}_mean"),
        moments.std(col("amounts")).alias(f"{amount_col}_std"),
        *totals,
        *extra_cols,
    )


def count_distinct_per_group(
    df: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Count rows, non-null values and distinct values of ``value_col`` per ``group_col``."""
    pair_counts = df.groupBy(group_col, value_col).count()
    return pair_counts.groupBy(group_col).agg(
        F.sum("count").alias("n_rows"),
        null_to_zero(F.sum(when(isnotnull(value_col), col("count")))).alias(
            "n_non_null"
        ),
        count(value_col).alias("n_distinct"),
    )


@dataclass(frozen=True)
class StatsLookup:
    """A materialized ``group_stats`` table, with per-key sizes for choosing each join strategy."""

    table: DataFrame
    bytes_per_key: Mapping[str, int]
    per: tuple[str, ...] = ()

    @classmethod
    def measure(cls, stored_stats: DataFrame, per: Sequence[str] = ()) -> "StatsLookup":
        sizes = (
            stored_stats.groupBy("key_name").agg(total_bytes(stored_stats)).collect()
        )
        return cls(stored_stats, dict(sizes), tuple(per))

    @classmethod
    def compute(cls, stats: DataFrame, per: Sequence[str] = ()) -> "StatsLookup":
        # Sorting the files lets a scan for a small key skip the pages of the large keys.
        return cls.measure(materialize(stats.sortWithinPartitions("key_name")), per)

    def attach_to(
        self,
        df: DataFrame,
        stats_by_key: Mapping[str, Sequence[str]],
        *extra_lookups: Lookup,
        counts_them: bool = False,
        together: bool = False,
    ) -> DataFrame:
        """Add ``<key>_<statistic>`` for each requested statistic, null for unseen key values.

        Each key's statistics are packed into one array per data type, which keeps rows narrow
        enough for all joins to run in one whole-stage codegen stage. ``extra_lookups`` are joined
        in the same call, so that two large lookups on the same join key share a shuffle.
        Set ``counts_them`` when the table's ``n_rows`` were computed from ``df`` itself.
        Set ``together`` to join with ``attach_together``.
        """
        key_types = dict(df.dtypes)
        stat_types = dict(self.table.dtypes)
        lookups = list(extra_lookups)
        unpacked = [
            name
            for lookup in extra_lookups
            for name in lookup.table.drop(*lookup.on).columns
        ]
        for key, stats in stats_by_key.items():
            packed = []
            for dtype in sorted({stat_types[stat] for stat in stats}):
                cols = [stat for stat in stats if stat_types[stat] == dtype]
                packed.append(f"array({', '.join(cols)}) AS _{key}_{dtype}")
                unpacked += [
                    f"_{key}_{dtype}[{i}] AS {key}_{stat}"
                    for i, stat in enumerate(cols)
                ]
            key_df = self.table.filter(f"key_name = '{key}'")
            join_keys = f"try_cast(key_value AS {key_types[key]}) AS {key}", *self.per
            table = key_df.selectExpr(*join_keys, *packed)
            n_bytes = self.bytes_per_key.get(key, 0)
            key_counts = (
                key_df.selectExpr(*join_keys, "n_rows") if counts_them else None
            )
            lookups.append(Lookup(table, (key, *self.per), n_bytes, key_counts))
        joined = (attach_together if together else attach)(df, *lookups)
        return joined.selectExpr(*(f"`{name}`" for name in df.columns), *unpacked)
