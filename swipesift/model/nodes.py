"""Executor-side tree building: route binned rows, aggregate histograms and split nodes.

The root is node 1, and node ``k`` has children ``2k`` and ``2k + 1``. Tasks exchange only plain
tuples and arrays, so this package does not need to be installed on the executors.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from swipesift.model.bundles import Bundles

# (slot, last bin that goes left) if numeric, or (slot, categories that go left) if categorical.
SplitRule = tuple[int, int | tuple[int, ...]]
# (row count, residual sum, variance reduction, split rule).
Node = tuple[int, float, float, SplitRule | None]
Tree = dict[int, Node]

_MIN_GAIN = float(np.finfo(float).eps)


def get_split_rules(tree: Tree) -> dict[int, SplitRule]:
    return {node_no: rule for node_no, (*_, rule) in tree.items() if rule}


def _split_rows(
    bundles: Bundles, codes: np.ndarray, rows: np.ndarray, rule: SplitRule
) -> tuple[np.ndarray, np.ndarray]:
    slot, left = rule
    bundle, bins = bundles.locate(slot)
    code_mask = np.isin(bins, left) if isinstance(left, tuple) else bins <= left
    left_mask = code_mask.take(codes[bundle].take(rows))
    return rows[left_mask], rows[~left_mask]


def route_to_leaves(
    bundles: Bundles, codes: np.ndarray, rules: Mapping[int, SplitRule]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the node number and row indices of each non-empty leaf."""
    stack = [(1, np.arange(codes.shape[1]))]
    while stack:
        node_no, rows = stack.pop()
        if node_no in rules and len(rows):
            stack += enumerate(
                _split_rows(bundles, codes, rows, rules[node_no]), start=2 * node_no
            )
        elif len(rows):
            yield node_no, rows


@dataclass(frozen=True)
class Splitter:
    """Split finder for one tree. Slot ``k`` spans histogram bins ``starts[k]:starts[k + 1]``."""

    starts: np.ndarray
    category_slots: tuple[int, ...]
    max_depth: int
    min_leaf_rows: int
    input_share: float
    seed: tuple[int, int]

    def may_split(self, node_no: int, n_rows: int) -> bool:
        return (
            node_no.bit_length() <= self.max_depth and n_rows >= 2 * self.min_leaf_rows
        )

    def split(self, node_no: int, histogram: np.ndarray) -> Tree:
        """Return the node with its best split and children, or a leaf if no split has any gain."""
        starts = self.starts
        sorted_hist = histogram.copy()
        bin_orders = {}
        n_rows, total = node_stats = histogram[:, : starts[1]].sum(axis=1)
        for slot in self.category_slots:
            slot_hist = sorted_hist[:, starts[slot] : starts[slot + 1]]
            means = np.where(
                slot_hist[0] > 0, slot_hist[1] / np.maximum(slot_hist[0], 1), np.inf
            )
            bin_orders[slot] = np.argsort(means, kind="stable")
            slot_hist[:] = slot_hist[:, bin_orders[slot]]
        # Each slot's bins sum to the node totals, so subtracting them resets the cumsum per slot.
        sorted_hist[:, starts[1:-1]] -= node_stats[:, None]
        n_left, left_sum = sorted_hist.cumsum(axis=1)
        n_pairs = n_left * (n_rows - n_left)
        is_valid = (n_left >= self.min_leaf_rows) & (
            n_left <= n_rows - self.min_leaf_rows
        )
        if self.input_share < 1:
            slot_ranks = np.random.default_rng([*self.seed, node_no]).permutation(
                len(starts) - 1
            )
            is_valid &= np.repeat(
                slot_ranks < self.input_share * len(slot_ranks), np.diff(starts)
            )
        gains = (
            (left_sum - n_left * (total / n_rows)) ** 2
            / np.maximum(n_pairs, 1)
            * is_valid
        )
        best = gains.argmax()
        if gains[best] <= _MIN_GAIN or not self.may_split(node_no, n_rows):
            return {node_no: (int(n_rows), float(total), 0.0, None)}
        slot = int(np.searchsorted(starts, best, "right")) - 1
        split_bin = int(best - starts[slot])
        rule = slot, (
            tuple(bin_orders[slot][: split_bin + 1].tolist())
            if slot in bin_orders
            else split_bin
        )
        return {
            node_no: (int(n_rows), float(total), float(gains[best]), rule),
            2 * node_no: (int(n_left[best]), float(left_sum[best]), 0.0, None),
            2 * node_no
            + 1: (int(n_rows - n_left[best]), float(total - left_sum[best]), 0.0, None),
        }

    def subtree(
        self, root: int, bundles: Bundles, codes: np.ndarray, residuals: np.ndarray
    ) -> Tree:
        """Grow the subtree at node ``root``, given all the rows that reach that node."""
        tree, rows = {}, np.arange(len(residuals))
        stack = [(root, rows, bundles.histogram(codes, residuals, rows))]
        while stack:
            node_no, rows, histogram = stack.pop()
            tree |= self.split(node_no, histogram)
            if not (rule := tree[node_no][-1]):
                continue
            children = enumerate(
                _split_rows(bundles, codes, rows, rule), start=2 * node_no
            )
            (small_no, small_rows), (large_no, large_rows) = sorted(
                children, key=lambda c: len(c[1])
            )
            if self.may_split(large_no, len(large_rows)):
                small_hist = bundles.histogram(codes, residuals, small_rows)
                stack.append((large_no, large_rows, histogram - small_hist))
                if self.may_split(small_no, len(small_rows)):
                    stack.append((small_no, small_rows, small_hist))
        return tree
