"""Gradient boosting rounds, run as Spark jobs over cached blocks of binned rows.

Trees follow MLlib's ``GBTClassifier`` definition, with no row or feature subsampling. MLlib
shuffles one histogram per task and node, which for deep trees is far more data than the rows. Here
only large nodes are aggregated across tasks. The rows of a small node are shuffled to a single
task, which builds its subtree locally (PLANET: Panda, Herbach, Basu and Bayardo, 2009).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from swipesift.functions.batches import rebatch
from swipesift.model.bins import Bins
from swipesift.model.bundles import Bundles
from swipesift.model.nodes import Splitter, Tree, route_to_leaves, get_split_rules
from swipesift.sources.scratch import rolling_checkpoints

# Bundled bin codes, labels as -1 or 1, and margins (half the current log-odds).
Block = tuple[np.ndarray, np.ndarray, np.ndarray | None]

_BLOCK_ROWS = 131_072
# The small-node threshold is a fraction of the total row count, clamped to these bounds.
_SMALL_SHARE = 1 / 128
_LEAST_SMALL_ROWS = 100_000
_MOST_SMALL_ROWS = 500_000
# Above this many partial histograms, reduce them with a shuffle before collecting.
_COLLECTED_HISTOGRAMS = 64
_ROUNDS_PER_CHECKPOINT = 25


def _build_binned_blocks(vectors: DataFrame, bins: Bins) -> RDD:
    """Return an RDD of (bin code matrix, labels as -1 or 1), with one matrix row per input row."""
    code_type = bins.code_type
    block_rows = _BLOCK_ROWS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, block_rows):
            labels = (2 * batch["label"].to_numpy() - 1).astype(np.int8).tobytes()
            codes = b"".join(batch["features"].to_pylist())
            yield pa.record_batch({"codes": [codes], "signs": [labels]})

    def unpack(packed: tuple[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(packed[0], code_type)
        labels = np.frombuffer(packed[1], np.int8)
        return codes.reshape(len(labels), -1), labels

    return vectors.mapInArrow(pack, "codes binary, signs binary").rdd.map(unpack)


def _bundle_blocks(blocks: RDD, bundles: Bundles) -> RDD:
    return blocks.map(lambda block: (bundles.encode(block[0]), block[1], None))


def _compute_residuals(block: Block, n_rows: int) -> np.ndarray:
    """Return the next tree's targets: the labels at first, then the negative log loss gradient.

    Residuals are rounded just enough to make any sum of ``n_rows`` of them exact, so trees do not
    depend on partitioning or on the order in which partial sums are merged.
    """
    _, labels, margins = block
    if margins is None:
        return labels.astype(float)
    scale = 2.0 ** (50 - n_rows.bit_length())
    return np.rint(2 * scale * (labels - np.tanh(margins))) / scale


def _compute_histograms(
    blocks: RDD, splitter: Splitter, tree: Tree, node_ids: set[int], bundles: Bundles
) -> dict[int, np.ndarray]:
    rules, n_rows = get_split_rules(tree), tree[1][0]

    def aggregate_partition(
        partition: Iterable[Block],
    ) -> Iterable[tuple[int, np.ndarray]]:
        histograms = defaultdict(int)
        for block in partition:
            codes = block[0]
            residuals = _compute_residuals(block, n_rows)
            for node_id, row_indices in route_to_leaves(bundles, codes, rules):
                if node_id in node_ids:
                    histograms[node_id] += bundles.histogram(
                        codes, residuals, row_indices
                    )
        return histograms.items()

    partials = blocks.mapPartitions(aggregate_partition)
    n_tasks = blocks.getNumPartitions()
    if len(node_ids) * n_tasks > _COLLECTED_HISTOGRAMS:
        reduced = partials.reduceByKey(add, min(len(node_ids), n_tasks))
        totals = reduced.collectAsMap()
        # Otherwise Spark keeps the shuffle files for every tree level until garbage collection.
        reduced.cleanShuffleDependencies()
        return totals
    return partials.reduceByKeyLocally(add)


def _assign_nodes_to_tasks(sizes: dict[int, int], n_tasks: int) -> dict[int, int]:
    """Assign each node to a task, balancing row counts across tasks."""
    loads = [(0, task_id) for task_id in range(n_tasks)]
    assignments = {}
    for node_id in sorted(sizes, key=sizes.get, reverse=True):
        load, assignments[node_id] = loads[0]
        heapq.heapreplace(loads, (load + sizes[node_id], assignments[node_id]))
    return assignments


def _grow_subtrees(
    blocks: RDD, splitter: Splitter, tree: Tree, roots: Sequence[int], bundles: Bundles
) -> Tree:
    rules = get_split_rules(tree)
    n_rows = tree[1][0]
    sizes = {root: tree[root][0] for root in roots}
    n_tasks = min(len(roots), blocks.getNumPartitions())

    def split_by_node(block: Block) -> Iterator[tuple[int, tuple]]:
        codes = block[0]
        residuals = _compute_residuals(block, n_rows)
        for node_id, row_indices in route_to_leaves(bundles, codes, rules):
            if node_id in sizes:
                yield node_id, (codes.take(row_indices, axis=1), residuals[row_indices])

    def build_subtrees(partition: Iterable[tuple[int, tuple]]) -> Iterator[Tree]:
        chunks_by_node = defaultdict(list)
        for node_id, chunk in partition:
            chunks_by_node[node_id].append(chunk)
        for node_id, chunks in chunks_by_node.items():
            yield splitter.subtree(
                node_id, bundles, *map(np.hstack, zip(*chunks, strict=True))
            )

    shuffled = blocks.flatMap(split_by_node).partitionBy(
        n_tasks, _assign_nodes_to_tasks(sizes, n_tasks).get
    )
    subtrees = shuffled.mapPartitions(build_subtrees).collect()
    shuffled.cleanShuffleDependencies()
    return {node_id: node for subtree in subtrees for node_id, node in subtree.items()}


def _grow(blocks: RDD, splitter: Splitter, n_rows: int, bundles: Bundles) -> Tree:
    """Grow a tree with one job per level that has large nodes, then one job for all small nodes."""
    max_small_rows = min(
        max(n_rows * _SMALL_SHARE, _LEAST_SMALL_ROWS), _MOST_SMALL_ROWS
    )
    tree: Tree = {1: (n_rows, 0.0, 0.0, None)}
    if n_rows <= max_small_rows:
        return _grow_subtrees(blocks, splitter, tree, [1], bundles)
    frontier, small_ids = _compute_histograms(blocks, splitter, tree, {1}, bundles), []
    while frontier:
        for node_id, histogram in frontier.items():
            tree |= splitter.split(node_id, histogram)
        children = [
            2 * nid + side for nid in frontier if tree[nid][-1] for side in (0, 1)
        ]
        splittable = [nid for nid in children if splitter.may_split(nid, tree[nid][0])]
        large_ids = [nid for nid in splittable if tree[nid][0] > max_small_rows]
        # Histogram subtraction: aggregate the smaller sibling and derive the other from the parent.
        smaller_siblings = {
            min(nid, nid ^ 1, key=lambda i: (tree[i][0], i)) for nid in large_ids
        }
        histograms = (
            _compute_histograms(blocks, splitter, tree, smaller_siblings, bundles)
            if smaller_siblings
            else {}
        )
        histograms |= {
            nid ^ 1: frontier[nid // 2] - histograms[nid] for nid in smaller_siblings
        }
        # If a small node's histogram is already available, split it before shuffling its rows.
        frontier = {nid: histograms[nid] for nid in splittable if nid in histograms}
        small_ids += [nid for nid in splittable if nid not in histograms]
    return (
        tree | _grow_subtrees(blocks, splitter, tree, small_ids, bundles)
        if small_ids
        else tree
    )


def _update_predictions(
    blocks: RDD, tree: Tree, weight: float, bundles: Bundles
) -> RDD:
    leaf_values = {
        nid: weight * total / n for nid, (n, total, _, rule) in tree.items() if not rule
    }
    broadcast_tree = blocks.context.broadcast((get_split_rules(tree), leaf_values))

    def update_margins(block: Block) -> Block:
        (codes, labels, margins), (rules, leaf_values) = block, broadcast_tree.value
        margins = np.zeros(len(labels)) if margins is None else margins.copy()
        for node_id, row_indices in route_to_leaves(bundles, codes, rules):
            margins[row_indices] += leaf_values[node_id]
        return codes, labels, margins

    return blocks.map(update_margins)


def boost(
    vectors: DataFrame,
    bins: Bins,
    n_rows: int,
    rounds: Sequence[tuple[Splitter, float]],
) -> Iterator[Tree]:
    """Yield one tree per (splitter, weight) round, fitted to the residuals of the earlier trees."""
    cached = [_build_binned_blocks(vectors, bins).persist(StorageLevel.MEMORY_AND_DISK)]
    with rolling_checkpoints(vectors.sparkSession) as checkpoint:
        try:
            # Populate the cache in parallel before reading any individual block.
            cached[0].count()
            bundles = Bundles.fit(cached[0].keys(), bins.sizes)
            cached.append(
                _bundle_blocks(cached[0], bundles).persist(StorageLevel.MEMORY_AND_DISK)
            )
            for round_no, (splitter, weight) in enumerate(rounds):
                blocks = cached[-1]
                if round_no and round_no % _ROUNDS_PER_CHECKPOINT == 0:
                    checkpoint(blocks)
                tree = _grow(blocks, splitter, n_rows, bundles)
                yield tree
                cached.pop(0).unpersist()
                updated_blocks = _update_predictions(blocks, tree, weight, bundles)
                cached.append(updated_blocks.persist(StorageLevel.MEMORY_AND_DISK))
        finally:
            for blocks in cached:
                blocks.unpersist()
