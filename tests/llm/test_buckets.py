"""Tests for the comparison cost of skewed buckets, using integer nodes and simple link rules."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, size

from swipesift.llm.buckets import (
    TILE_MEMBERS,
    find_bucket_components,
    should_compare,
    find_shared_buckets,
)
from swipesift.operators.lookup import Lookup
from swipesift.sources.scratch import materialize


def run_connected_components(
    spark, n_nodes: int, buckets_expr: str, link_condition: str
) -> tuple[dict, list[list[tuple]]]:
    """Return the node-to-root mapping and the (left, right) tile sizes of each pass."""
    passes = []

    def find_links(tiles: DataFrame) -> DataFrame:
        materialized = materialize(tiles)
        passes.append(materialized.select(size("left"), size("right")).collect())
        exploded = materialized.selectExpr("explode(left) AS x", "right")
        return exploded.selectExpr(
            "x.group AS a", f"explode(filter(right, y -> {link_condition}).group) AS b"
        )

    nodes = spark.range(n_nodes).selectExpr(
        "id AS node", "id AS detail", "8 AS n_bytes"
    )
    members = find_shared_buckets(nodes, expr(buckets_expr), "n_bytes")
    details = Lookup.compute(nodes.drop("n_bytes"), "node")
    return dict(find_bucket_components(members, details, find_links).collect()), passes


def test_near_duplicates_are_compared_only_with_original(spark):
    original = 777
    buckets_expr = f"IF(node = {original}, sequence(0L, 9L), array(node % 10))"
    roots, passes = run_connected_components(
        spark, 30_000, buckets_expr, f"{original} IN (x.detail, y.detail)"
    )
    assert roots == dict.fromkeys(range(1, 30_000), 0)
    assert passes == [[(1, 1)] * 29_999]


def test_bounded_tiles_find_link_missed_by_hub_pass(spark):
    roots, (_, tile_sizes) = run_connected_components(
        spark, 2000, "array(0L)", "x.detail * y.detail = 1009 * 1013"
    )
    assert roots == {1013: 1009}
    assert len(tile_sizes) > 50 and max(map(max, tile_sizes)) < 1.5 * TILE_MEMBERS


def test_candidate_pairs_are_deduplicated_across_buckets(spark):
    passes, partition_counts = [], []

    def find_links(tiles: DataFrame) -> DataFrame:
        pairs = tiles.withColumn("x", explode("left")).withColumn("y", explode("right"))
        candidates = pairs.filter(should_compare(col("x"), col("y"))).selectExpr(
            "x.group a", "y.group b"
        )
        passes.append([tuple(sorted(pair)) for pair in candidates.collect()])
        partition_counts.append(tiles.rdd.getNumPartitions())
        return candidates.limit(0)

    nodes = spark.range(30).selectExpr("id AS node", "id AS detail", "8 AS n_bytes")
    members = find_shared_buckets(
        nodes, expr("array(0L, 1 + node % 2, 3 + node % 3)"), "n_bytes"
    )
    find_bucket_components(
        members, Lookup.compute(nodes.drop("n_bytes"), "node"), find_links
    )
    hub_pairs, tile_pairs = passes
    assert len(tile_pairs) == len(set(tile_pairs))
    assert {*hub_pairs, *tile_pairs} == set(combinations(range(30), 2))
    assert partition_counts[1] == int(spark.conf.get("spark.sql.shuffle.partitions"))
