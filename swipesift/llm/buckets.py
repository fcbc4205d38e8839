"""Find connected components of similar hash bucket members without enumerating all pairs.

The first pass compares each member with its bucket's hub: the member with the most collisions
across all its buckets, typically the original of many near-duplicates. This resolves such a group
in linear time regardless of size. The second pass compares members outside their bucket's largest
component with the rest of the bucket, in bounded-size tiles distributed across all tasks. The
components are identical to those from an all-pairs comparison within each bucket.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from swipesift.llm.stars import find_connected_components
from swipesift.operators.lookup import Lookup, attach, join_unsalted
from swipesift.session import shuffle_partitions
from swipesift.sources.scratch import materialize

# Approximate limits for one side of a tile; whichever is reached first applies.
TILE_BYTES = 2 * 1024 * 1024
TILE_MEMBERS = 256

# Takes tiles, whose ``left`` and ``right`` arrays hold structs of ``group`` and ``detail``, and
# returns edges ``(a, b)`` that connect the groups of all similar members on opposite sides. It may
# skip pairs for which ``should_compare`` is false.
LinkFinder = Callable[[DataFrame], DataFrame]


def find_shared_buckets(
    nodes: DataFrame, buckets: Column, *extra_cols: Column | str
) -> DataFrame:
    """Materialize one row per ``node`` and ``bucket`` for buckets with a ``count`` above one."""
    bucket = explode(buckets).alias("bucket")
    # The explode multiplies rows, so repartition to give each task fewer rows than a scan would.
    partitioned = nodes.repartition(shuffle_partitions(nodes.sparkSession))
    bucket_sizes = partitioned.select(bucket).groupBy("bucket").count()
    shared_buckets = Lookup.compute(bucket_sizes.filter("count > 1"), "bucket")
    members = nodes.select("node", *extra_cols, bucket)
    return materialize(attach(members, shared_buckets, how="inner", spread_by=["node"]))


def _join_node_details(rows: DataFrame, details: Lookup) -> DataFrame:
    """Add each node's ``detail`` and a ``listed`` array of all its rows.

    The rows, only a few per node, are the lookup side of the join as the details are much larger.
    """
    collected_rows = collect_set(struct(*rows.drop("node").columns)).alias("listed")
    rows_by_node = Lookup.compute(rows.groupBy("node").agg(collected_rows), "node")
    joined = join_unsalted(details.table, rows_by_node, "inner")
    return joined.select("node", "detail", "listed", inline("listed"))


def _member(
    group_col: str, detail_col: str, on_both_sides: Column, earlier_buckets: Column
) -> Column:
    return struct(
        col(group_col).alias("group"),
        col(detail_col).alias("detail"),
        on_both_sides.alias("on_both_sides"),
        earlier_buckets.alias("earlier_buckets"),
    )


def should_compare(left: Column, right: Column) -> Column:
    """Return whether to compare two tile members, skipping redundant comparisons.

    Members of different groups are compared only in their first shared bucket, and in one order.
    """
    return (
        (left["group"] != right["group"])
        & ~(right["on_both_sides"] & (right["group"] < left["group"]))
        & ~arrays_overlap(left["earlier_buckets"], right["earlier_buckets"])
    )


def _build_hub_tiles(spokes: DataFrame, details: Lookup) -> DataFrame:
    pairs = _join_node_details(spokes.select("node", "hub").distinct(), details)
    hubs = Lookup.compute(spokes.select("hub").distinct(), "hub")
    renamed_details = details.table.toDF("hub", "hub_detail")
    hub_details = Lookup.measure(
        join_unsalted(renamed_details, hubs, "left_semi"), "hub"
    )
    member_defaults = lit(False), array().cast("array<long>")
    return attach(pairs.drop("listed"), hub_details, spread_by=["node"]).select(
        array(_member("node", "detail", *member_defaults)).alias("left"),
        array(_member("hub", "hub_detail", *member_defaults)).alias("right"),
    )


def _find_unresolved_buckets(members: DataFrame) -> Lookup:
    """Return buckets that contain multiple groups, with their largest group and tile grid size.

    Near-duplicates collide in many buckets, so buckets with identical members are deduplicated.
    """
    tile_fraction = greatest(col("n_bytes") / TILE_BYTES, lit(1 / TILE_MEMBERS))
    groups = members.groupBy("bucket", "group").agg(
        F.sum(tile_fraction).alias("load"), bit_xor(xxhash64("node")).alias("members")
    )
    grids = groups.groupBy("bucket").agg(
        bit_xor("members").alias("members"),
        F.max(struct("load", "group"))["group"].alias("main_group"),
        ceil(F.sum("load") - F.max("load")).alias("n_rows"),
        ceil(F.sum("load")).alias("n_columns"),
    )
    by_members = grids.filter("n_rows > 0").groupBy(
        "members", "main_group", "n_rows", "n_columns"
    )
    return Lookup.compute(
        by_members.agg(F.min("bucket").alias("bucket")).drop("members"), "bucket"
    )


def _build_remaining_tiles(
    members: DataFrame, grids: Lookup, details: Lookup
) -> DataFrame:
    """Replicate each member across one grid column, and one row too if outside the main group."""
    outside_main_group = col("group") != col("main_group")
    assigned = attach(members, grids, how="inner", spread_by=["node"]).withColumns(
        {
            "own_row": when(outside_main_group, pmod(xxhash64("node"), "n_rows")),
            "own_column": pmod(xxhash64("node"), "n_columns"),
        }
    )
    tile_coords = expr("""array_union(
        transform(sequence(0, n_rows - 1), i -> struct(i AS row_no, own_column AS column_no)),
        transform(IF(own_row IS NULL, array(), sequence(0, n_columns - 1)),
                  j -> struct(own_row AS row_no, j AS column_no)))""")
    earlier_buckets = F.filter("listed.bucket", lambda bucket: bucket < col("bucket"))
    replicated = (
        _join_node_details(assigned.drop("n_bytes", "main_group"), details)
        .withColumn(
            "it", _member("group", "detail", isnotnull("own_row"), earlier_buckets)
        )
        .select("bucket", "own_row", "own_column", "it", inline(tile_coords))
    )
    tile_key = ["bucket", "row_no", "column_no"]
    side_aggs = (
        collect_list(expr("IF(own_row = row_no, it, NULL)")).alias("left"),
        collect_list(expr("IF(own_column = column_no, it, NULL)")).alias("right"),
    )
    # Tiles are small but CPU-heavy. An explicit partition count stops AQE from coalescing by size.
    partitioned = replicated.repartition(
        shuffle_partitions(members.sparkSession), *tile_key
    )
    tiles = partitioned.groupBy(*tile_key).agg(*side_aggs)
    return tiles.filter((size("left") > 0) & (size("right") > 0)).select(
        "left", "right"
    )


def find_bucket_components(
    members: DataFrame, details: Lookup, find_links: LinkFinder
) -> DataFrame:
    """Map each linked non-root ``node`` to its ``root``, the smallest node in its component.

    ``members`` comes from ``find_shared_buckets``. ``details`` holds the ``detail`` used to compare
    each node, and the ``n_bytes`` column of ``members`` gives its size.
    """
    with_collisions = members.withColumn(
        "n_met", F.sum("count").over(Window.partitionBy("node"))
    )
    hub = F.max(struct("n_met", "node"))["node"].alias("hub")
    hubs = Lookup.compute(with_collisions.groupBy("bucket").agg(hub), "bucket")
    spokes = materialize(
        attach(members, hubs, spread_by=["node"]).filter("node != hub")
    )
    roots = Lookup.measure(
        find_connected_components(find_links(_build_hub_tiles(spokes, details))), "node"
    )

    labeled_spokes = attach(spokes, roots, spread_by=["bucket"]).select(
        "bucket", "node", "n_bytes", coalesce("root", "node").alias("group")
    )
    grids = _find_unresolved_buckets(labeled_spokes)
    if grids.is_empty:
        return roots.table
    merges = find_connected_components(
        find_links(_build_remaining_tiles(labeled_spokes, grids, details))
    )
    root_mapping = Lookup.measure(merges.toDF("root", "onward"), "root")
    remapped = attach(roots.table, root_mapping, spread_by=["node"])
    return remapped.select("node", coalesce("onward", "root").alias("root")).union(
        merges
    )
