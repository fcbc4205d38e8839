"""Connected components of cardholders linked by shared cards.

Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration draws a new
pseudo-random ordering and merges every node into the minimum of itself and its neighbours. This
removes a constant fraction of the nodes, so even a long chain needs only a logarithmic number of
iterations, each over fewer edges than the last.
"""

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, xxhash64

from swipesift.operators.lookup import Lookup, attach
from swipesift.sources.scratch import materialize


def _contract_edges(edges: DataFrame) -> Iterator[Lookup]:
    """Yield a mapping from ``node`` to ``into`` for each iteration, until no edges remain."""
    for iteration in count():
        neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        node_priority, neighbour_priority = (
            struct(
                xxhash64(lit(iteration), name).alias("priority"), col(name).alias("id")
            )
            for name in ("node", "other")
        )
        representative = least(node_priority, F.min(neighbour_priority))["id"].alias(
            "into"
        )
        merges = Lookup.compute(neighbours.groupBy("node").agg(representative), "node")
        if merges.is_empty:
            return
        yield merges
        lookups = merges.renamed(node="a", into="new_a"), merges.renamed(
            node="b", into="new_b"
        )
        edges = materialize(
            attach(edges, *lookups, spread_by=["a", "b"])
            .filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to its ``component``, a representative node ID."""
    contractions = list(_contract_edges(materialize(edges)))
    if not contractions:
        return edges.limit(0).toDF("node", "component")
    # Resolve the merges in reverse order so the lookup is always the smaller side of the join.
    components = contractions.pop()
    for merges in reversed(contractions):
        component_lookup = components.renamed(node="into", into="onward")
        joined = attach(merges.table, component_lookup, spread_by=["node"])
        resolved = joined.selectExpr("node", "coalesce(onward, into) AS into")
        components = Lookup.compute(resolved, "node")
    return components.table.toDF("node", "component")


def find_linked_groups(
    df: DataFrame, holder_col: str = "chid", card_col: str = "cano"
) -> DataFrame:
    """Return each non-null holder with its group's ID and holder, card and row counts.

    The group ID is the smallest holder ID in the group.
    """
    holder_cards = materialize(
        df.dropna(subset=holder_col)
        .groupBy(col(holder_col).alias("node"), col(card_col).alias("card"))
        .agg(F.count("*").alias("n_rows"))
    )
    cards = materialize(
        holder_cards.dropna(subset="card")
        .groupBy("card")
        .agg(F.min("node").alias("owner"), F.count("*").alias("n_users"))
    )
    # Linking a card's users to a single owner connects them all without generating every pair.
    shared_cards = Lookup.measure(cards.filter("n_users > 1").drop("n_users"), "card")
    edges = (
        attach(holder_cards, shared_cards, how="inner", spread_by=["node"])
        .filter("node != owner")
        .selectExpr("owner AS a", "node AS b")
    )
    # Attribute each card only to its owner, so it is counted once per group.
    holders = (
        holder_cards.selectExpr("node", "n_rows", "0 AS n_cards")
        .unionByName(cards.selectExpr("owner AS node", "0L AS n_rows", "1 AS n_cards"))
        .groupBy("node")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_cards").alias("n_cards"))
    )
    members = materialize(
        holders.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("n_holders"),
        F.sum("n_cards").alias("n_cards"),
        F.sum("n_rows").alias("n_rows"),
    )
    holder_components = members.select(col("node").alias(holder_col), "component")
    return attach(
        holder_components, Lookup.compute(groups, "component"), spread_by=[holder_col]
    ).drop("component")
