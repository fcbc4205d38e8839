import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from swipesift.operators.lookup import Lookup, attach, attach_together
from swipesift.session import BROADCAST_SETTING, session_settings
from tests.compare import assert_same_rows, physical_plan
from tests.support import counting_work

N_ROWS = 90_000


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return skewed rows: one third have a null join key and another third share a hot key."""
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE CAST(id % 500 AS STRING) END AS key"
    return spark.range(N_ROWS).selectExpr("'train' AS split", "id AS seq", key_expr)


@pytest.fixture
def table(spark) -> DataFrame:
    key_expr = (
        "CASE id WHEN 0 THEN NULL WHEN 1 THEN 'hot' ELSE CAST(id AS STRING) END AS key"
    )
    return spark.range(300).selectExpr(key_expr, "id AS payload")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    ("limit", "strategy"), [(0, "SortMergeJoin"), (2000, "ShuffledHashJoin")]
)
def test_salted_join_matches_null_safe_join(
    spark, as_if_huge, rows, table, how, limit, strategy
):
    with session_settings(spark, {BROADCAST_SETTING: limit}):
        salted_df = attach(rows, Lookup.compute(table, "key"), how=how)
    assert strategy in physical_plan(salted_df)
    assert_same_rows(
        salted_df, rows.join(table, rows.key.eqNullSafe(table.key), how).drop(table.key)
    )


def test_hot_keys_are_spread_across_partitions(as_if_huge, rows, table):
    joined_df = attach(rows, Lookup.compute(table, "key")).select(
        spark_partition_id(), "payload"
    )
    partition_sizes = joined_df.toPandas().iloc[:, 0].value_counts()
    assert len(partition_sizes) == 8
    assert partition_sizes.max() < N_ROWS / 4


def test_lookup_is_broadcast_only_within_size_limit(spark, rows, table):
    lookup = Lookup.compute(table, "key")
    for limit, expect_shuffle in ((lookup.n_bytes, False), (lookup.n_bytes - 1, True)):
        conf = {BROADCAST_SETTING: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
        with session_settings(spark, conf):
            assert (
                "hashpartitioning" in physical_plan(attach(rows, lookup))
            ) == expect_shuffle


def test_size_estimate_includes_long_strings_and_arrays(spark):
    wide_df = spark.range(10).selectExpr(
        "id", "struct(repeat('x', 1000)) s", "sequence(1, 500) a"
    )
    assert Lookup.measure(wide_df, "id").n_bytes > 10 * (1000 + 500 * 4)
    assert Lookup.measure(wide_df.limit(0), "id").is_empty


def test_multiple_large_lookups_share_one_balanced_shuffle(as_if_huge, rows, table):
    df = rows.selectExpr("*", "IF(seq % 2 = 0, NULL, string(seq % 401)) AS other")
    lookups = Lookup.compute(table, "key"), Lookup.compute(
        table.toDF("other", "more"), "other"
    )
    joined_df = attach_together(df, *lookups)
    assert_same_rows(joined_df, attach(df, *lookups))
    with counting_work(rows.sparkSession) as metrics:
        partition_ids = (
            joined_df.select(spark_partition_id(), "*").toPandas().iloc[:, 0]
        )
    assert N_ROWS <= metrics["shuffled_rows"] < 1.1 * N_ROWS
    assert partition_ids.value_counts().max() < N_ROWS / 4
