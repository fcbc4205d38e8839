"""Many-to-one joins that handle skewed keys and tables too large to broadcast.

A lookup has at most one row per join key and a measured size. Lookups within the broadcast limit
use a broadcast join, which avoids shuffling the input. Larger ones use a shuffle join, with each
hot key salted in proportion to its row count. Joins are null-safe.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from swipesift.operators.reshape import select_columns
from swipesift.schema import ROW_ID
from swipesift.session import broadcast_limit, shuffle_partitions
from swipesift.sources.scratch import materialize

# A salt bucket holds at most a quarter of the rows of an average task.
_SALT_BUCKETS_PER_TASK = 4
# Enough samples to estimate a hot key's row count within a few percent.
_SAMPLES_PER_SALT_BUCKET = 1000
_WORD_BYTES = 8
_BITS_PER_KEY = 3


def _bytes_sql(value_sql: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        payload_size_sql = f"coalesce(octet_length({value_sql}), 0)"
    elif isinstance(data_type, StructType):
        payload_size_sql = " + ".join(
            _bytes_sql(f"{value_sql}.`{f.name}`", f.dataType) for f in data_type
        )
    elif isinstance(data_type, ArrayType):
        item_size_sql = _bytes_sql("item", data_type.elementType)
        payload_size_sql = f"coalesce(aggregate({value_sql}, 0L, (total, item) -> total + {item_size_sql}), 0)"
    else:
        return f"{_WORD_BYTES}L"
    return f"{_WORD_BYTES}L + {payload_size_sql}"


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate for the uncompressed size of all rows, including strings and arrays."""
    row_size_sql = " + ".join(
        _bytes_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return expr(f"coalesce(sum({row_size_sql}), 0)")


@dataclass(frozen=True)
class Lookup:
    """A materialised table that is unique on the join keys ``on`` and takes ``n_bytes`` in memory.

    If it was derived from the DataFrame it is joined to, ``key_rows`` can supply ``n_rows`` per
    key, which avoids scanning that DataFrame for hot keys.
    """

    table: DataFrame
    on: tuple[str, ...]
    n_bytes: int
    key_rows: DataFrame | None = None

    @classmethod
    def measure(cls, materialised_df: DataFrame, *on: str) -> "Lookup":
        return cls(
            materialised_df,
            on,
            materialised_df.agg(total_bytes(materialised_df)).first()[0],
        )

    @classmethod
    def compute(cls, df: DataFrame, *on: str) -> "Lookup":
        return cls.measure(materialize(df), *on)

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    def renamed(self, **new_names: str) -> "Lookup":
        on = tuple(new_names.get(name, name) for name in self.on)
        column_names = (new_names.get(name, name) for name in self.table.columns)
        return Lookup(self.table.toDF(*column_names), on, self.n_bytes)


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    for key in on:
        right = right.withColumnRenamed(key, f"_right_{key}")
    # Plain equality gives a narrower hash key and is equivalent when the left key is non-nullable.
    operators = {key: "<=>" if left.schema[key].nullable else "=" for key in on}
    join_condition = " AND ".join(
        f"`{key}` {operators[key]} `_right_{key}`" for key in on
    )
    return left.join(right, expr(join_condition), how).drop(
        *(f"_right_{key}" for key in on)
    )


def _find_hot_keys(
    rows: DataFrame, on: Sequence[str], key_counts: DataFrame | None
) -> DataFrame:
    """Return the keys that need multiple salt buckets, with the bucket count in ``_slices``.

    Each hot key exceeds a fixed fraction of the rows, so their number is bounded by the shuffle
    partition setting regardless of data size. If ``key_counts`` is None, counts are estimated from
    a sample to avoid shuffling every key. Estimates affect only partitioning, not the join result.
    """
    n_rows = (
        rows.count()
        if key_counts is None
        else key_counts.agg(F.sum("n_rows")).first()[0]
    )
    rows_per_bucket = (
        n_rows // (_SALT_BUCKETS_PER_TASK * shuffle_partitions(rows.sparkSession)) + 1
    )
    if key_counts is None:
        fraction = min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_bucket)
        sample_df = rows.select(*on).sample(fraction, seed=0)
        key_counts = sample_df.groupBy(*on).agg((count("*") / fraction).alias("n_rows"))
    bucket_counts = key_counts.select(
        *on, ceil(col("n_rows") / rows_per_bucket).alias("_slices")
    )
    # Materialise so that both sides of the join and any retried tasks see the same hot keys.
    return broadcast(materialize(bucket_counts.filter(col("_slices") > 1)))


def _salt(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], salt: Column
) -> DataFrame:
    joined_df = join_null_safe(df, hot_keys, on, "left").fillna({"_slices": 1})
    return joined_df.withColumn("_salt", salt).drop("_slices")


def _with_shuffle_join_hint(lookup_df: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a shuffle hash join, which avoids sorting, if each lookup partition fits in memory."""
    spark = lookup_df.sparkSession
    fits_in_memory = n_bytes <= shuffle_partitions(spark) * broadcast_limit(spark)
    return lookup_df.hint("shuffle_hash") if fits_in_memory else lookup_df


def _row_salt(spread_by: Sequence[str]) -> Column:
    # Derive the salt from the row's identity so partitioning is deterministic across task retries.
    return pmod(xxhash64(*spread_by), col("_slices"))


def _explode_salts() -> Column:
    return explode(sequence(lit(0), col("_slices") - 1))


def _join_salted(
    rows: DataFrame, lookups: Sequence[Lookup], how: str, spread_by: Sequence[str]
) -> DataFrame:
    joined_df = rows
    for on in dict.fromkeys(lookup.on for lookup in lookups):
        same_key_lookups = [lookup for lookup in lookups if lookup.on == on]
        hot_keys = _find_hot_keys(rows, on, same_key_lookups[0].key_rows)
        joined_df = _salt(joined_df, hot_keys, on, _row_salt(spread_by))
        # Lookups on the same join key share a salt, so the input is shuffled once for all of them.
        for lookup in same_key_lookups:
            replicated_df = _with_shuffle_join_hint(
                _salt(lookup.table, hot_keys, on, _explode_salts()), lookup.n_bytes
            )
            joined_df = join_null_safe(joined_df, replicated_df, [*on, "_salt"], how)
        joined_df = joined_df.drop("_salt")
    return joined_df


def join_unsalted(rows: DataFrame, lookup: Lookup, how: str = "left") -> DataFrame:
    """Join like ``attach`` but skip hot key detection, for join keys that identify a row.

    With such keys, only duplicate rows can cause skew. Salting cannot separate duplicates, so they
    are left to Spark's adaptive skew join.
    """
    if lookup.n_bytes <= broadcast_limit(rows.sparkSession):
        return join_null_safe(rows, broadcast(lookup.table), lookup.on, how)
    return join_null_safe(
        rows, _with_shuffle_join_hint(lookup.table, lookup.n_bytes), lookup.on, how
    )


def attach(
    rows: DataFrame,
    *lookups: Lookup,
    how: str = "left",
    spread_by: Sequence[str] = ROW_ID,
) -> DataFrame:
    """Join lookups to ``rows`` using a ``left``, ``inner``, ``left_semi`` or ``left_anti`` join.

    The ``spread_by`` columns determine the salt and should vary among rows with the same key.
    Shuffle joins run first, while the rows are still narrow, so select the added columns by name
    rather than by position.
    """
    max_bytes = broadcast_limit(rows.sparkSession)
    large_lookups = [lookup for lookup in lookups if lookup.n_bytes > max_bytes]
    joined_df = (
        _join_salted(rows, large_lookups, how, spread_by) if large_lookups else rows
    )
    for lookup in lookups:
        if lookup.n_bytes <= max_bytes:
            joined_df = join_null_safe(
                joined_df, broadcast(lookup.table), lookup.on, how
            )
    return joined_df


def attach_together(
    rows: DataFrame, *lookups: Lookup, spread_by: Sequence[str] = ROW_ID
) -> DataFrame:
    """Left join like ``attach``, shuffling ``rows`` once even if large lookups have different keys.

    The input is partitioned by the first large lookup's join key, and each partition receives only
    the lookup entries it needs. This helps when rows are wide and keys repeat. The join keys of
    ``rows`` are read in advance, so it should be a plain scan.
    """
    max_bytes = broadcast_limit(rows.sparkSession)
    n_partitions = shuffle_partitions(rows.sparkSession)
    large_lookups = [lookup for lookup in lookups if lookup.n_bytes > max_bytes]
    if len({lookup.on for lookup in large_lookups}) < 2:
        return attach(rows, *lookups, spread_by=spread_by)
    partition_cols = large_lookups[0].on
    hot_keys = _find_hot_keys(rows, partition_cols, large_lookups[0].key_rows)
    # Assign a hot key's salt buckets to partitions round-robin. The partition ID must be
    # non-nullable, or the join would use null-safe equality and shuffle the rows again.
    round_robin_id = pmod(
        F.hash(*partition_cols) + col("_salt").cast("long"), lit(n_partitions)
    )
    partition_id = coalesce(round_robin_id.cast("int"), lit(0))

    def with_partition_id(df: DataFrame, salt: Column) -> DataFrame:
        return _salt(df, hot_keys, partition_cols, salt).withColumn(
            "_task", partition_id
        )

    salted_df = with_partition_id(rows, _row_salt(spread_by))
    joined_df = salted_df.repartitionById(n_partitions, col("_task"))
    # Join on the first key last, so that a sort-merge join leaves the rows sorted by that key.
    for lookup in reversed(large_lookups):
        on = "_task", *lookup.on
        if (
            lookup.on == partition_cols
            and lookup.table.select(*partition_cols).dtypes
            == rows.select(*partition_cols).dtypes
        ):
            routed_lookup = Lookup(
                with_partition_id(lookup.table, _explode_salts()),
                (*on, "_salt"),
                lookup.n_bytes,
            )
        else:
            # Each key appears at most once per partition ID, so there are no hot keys here.
            required_keys = salted_df.select(*on).distinct()
            routed_lookup = Lookup.compute(
                join_unsalted(required_keys, lookup, "inner"), *on
            )
        lookup_df = routed_lookup.table.repartitionById(n_partitions, col("_task"))
        joined_df = join_null_safe(
            joined_df,
            _with_shuffle_join_hint(lookup_df, routed_lookup.n_bytes),
            routed_lookup.on,
            "left",
        )
    joined_df = attach(
        joined_df,
        *(
            small_lookup
            for small_lookup in lookups
            if small_lookup.n_bytes <= max_bytes
        ),
    )
    added_cols = (
        name
        for lookup in lookups
        for name in lookup.table.columns
        if name not in lookup.on
    )
    return select_columns(joined_df, [*rows.columns, *added_cols])


def _apply_bloom_filter(
    rows: DataFrame, key_hashes: DataFrame, n_words: int
) -> DataFrame:
    """Filter on ``_key_hash`` with a broadcast Bloom filter; each hash sets a few bits of one word."""
    word_index = expr(f"pmod(_key_hash >> {6 * _BITS_PER_KEY}, {n_words})")
    bit_exprs = (
        f"shiftleft(1L, INT((_key_hash >> {6 * i}) & 63))" for i in range(_BITS_PER_KEY)
    )
    bit_mask = expr(" | ".join(bit_exprs))
    bloom_filter = key_hashes.groupBy(word_index.alias("_word_no")).agg(
        bit_or(bit_mask).alias("_word")
    )
    might_contain = (word_index == col("_word_no")) & (
        col("_word").bitwiseAND(bit_mask) == bit_mask
    )
    return rows.join(broadcast(materialize(bloom_filter)), might_contain, "left_semi")


def prefilter_by_keys(materialised_df: DataFrame, lookup: Lookup) -> DataFrame:
    """Keep rows whose key is in the lookup, allowing false positives, without shuffling the rows.

    Use this before a selective join that would otherwise shuffle every row. Only key hashes are
    shuffled, so the join keys must have the same types on both sides.
    """
    max_bytes = broadcast_limit(materialised_df.sparkSession)
    if lookup.n_bytes <= max_bytes:
        return materialised_df
    key_hash = xxhash64(*lookup.on).alias("_key_hash")
    input_hashes, lookup_hashes = (
        side.select(key_hash).distinct() for side in (materialised_df, lookup.table)
    )
    common_hashes = Lookup.compute(
        input_hashes.join(lookup_hashes, "_key_hash"), "_key_hash"
    )
    hashed_df = materialised_df.select("*", key_hash)
    if common_hashes.n_bytes > max_bytes:
        n_words = max(1, max_bytes // (2 * _WORD_BYTES))
        return _apply_bloom_filter(hashed_df, common_hashes.table, n_words).drop(
            "_key_hash"
        )
    return attach(hashed_df, common_hashes, how="left_semi").drop("_key_hash")
