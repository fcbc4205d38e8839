"""Feature bundling: correlated slots share one code to reduce the bytes shuffled and aggregated.

For example, the statistics of a low-cardinality key have at most one combination per key value.
Bundling is lossless: every observed combination gets its own code.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD

_N_CODES = 256
# Sample size for choosing candidate bundles. It does not affect the histogram sums.
_SAMPLE_ROWS = 8_192
# Candidate slots stay unbundled if the full dataset has more combinations than this.
_MAX_COMBINATIONS = 8_192
# Aggregation batch size, chosen so that the temporary arrays fit in the CPU cache.
_ROWS_PER_BATCH = 16_384
# Below this batch size, the overhead of one call per bundle outweighs the per-row work.
_SMALL_BATCH_ROWS = 512


def _group_columns(bins: np.ndarray) -> list[list[int]]:
    """Group columns greedily, adding each where it increases the joint cardinality least."""
    columns = [np.unique(column, return_inverse=True)[1] for column in bins.T]
    groups: list[tuple[list[int], np.ndarray, int]] = []
    for col_idx in sorted(range(len(columns)), key=lambda i: -columns[i].max()):
        column, size = columns[col_idx], columns[col_idx].max() + 1
        joint_sizes = [
            np.count_nonzero(np.bincount(codes * size + column))
            for _, codes, _ in groups
        ]
        candidates = [
            (n / groups[i][2], i) for i, n in enumerate(joint_sizes) if n <= _N_CODES
        ]
        if candidates:
            _, best_idx = min(candidates)
            codes = np.unique(groups[best_idx][1] * size + column, return_inverse=True)[
                1
            ]
            groups[best_idx] = (
                [*groups[best_idx][0], col_idx],
                codes,
                joint_sizes[best_idx],
            )
        else:
            groups.append(([col_idx], column, size))
    return [col_indices for col_indices, *_ in groups]


def _rows_to_binary(bins: np.ndarray) -> pa.Array:
    row_type = pa.binary(bins.shape[1] * bins.itemsize)
    return pa.Array.from_buffers(
        row_type, len(bins), [None, pa.py_buffer(bins.tobytes())]
    )


def _merge_distinct_rows(*parts: np.ndarray | None) -> np.ndarray | None:
    """Concatenate and deduplicate the parts. ``None`` means too many distinct rows."""
    if any(part is None for part in parts):
        return None
    bins = np.concatenate(parts)
    distinct = _rows_to_binary(bins).unique()
    if len(distinct) > _MAX_COMBINATIONS:
        return None
    return np.frombuffer(b"".join(distinct.to_pylist()), bins.dtype).reshape(
        len(distinct), -1
    )


@dataclass(frozen=True)
class Bundles:
    """Lookup tables: ``tables[k][c]`` holds the bins of ``slots[k]`` for bundle code ``c``."""

    slots: Sequence[Sequence[int]]
    tables: Sequence[np.ndarray]
    n_bins: np.ndarray

    @classmethod
    def fit(cls, blocks: RDD, n_bins: np.ndarray) -> "Bundles":
        """Fit bundles to an RDD of bin matrices, each of shape (rows, slots)."""

        def propose_bundles(bins: np.ndarray) -> list[list[int]]:
            return _group_columns(bins[:: -(-len(bins) // _SAMPLE_ROWS)])

        def find_distinct(bins: np.ndarray) -> list[np.ndarray | None]:
            return [
                _merge_distinct_rows(bins[:, slots]) if len(slots) > 1 else None
                for slots in candidates
            ]

        def finalize_bundles(
            slots: list[int], table: np.ndarray | None
        ) -> Iterator[tuple]:
            if table is None:
                for slot in slots:
                    yield [slot], np.arange(n_bins[slot], dtype=code_type)[:, None]
            else:
                for indices in _group_columns(table):
                    yield [slots[i] for i in indices], _merge_distinct_rows(
                        table[:, indices]
                    )

        code_type = np.min_scalar_type(n_bins.max() - 1)
        candidates = blocks.map(propose_bundles).first()
        tables = blocks.map(find_distinct).treeReduce(
            lambda a, b: list(map(_merge_distinct_rows, a, b))
        )
        bundles = (
            bundle
            for parts in map(finalize_bundles, candidates, tables)
            for bundle in parts
        )
        return cls(*zip(*bundles, strict=True), n_bins)

    def encode(self, bins: np.ndarray) -> np.ndarray:
        """Encode a (rows, slots) bin matrix as a (bundles, rows) code matrix."""
        codes = np.empty((len(self.slots), len(bins)), bins.dtype)
        for bundle_codes, slots, table in zip(
            codes, self.slots, self.tables, strict=True
        ):
            bundle_codes[:] = pc.index_in(
                _rows_to_binary(bins[:, slots]), _rows_to_binary(table)
            )
        return codes

    def locate(self, slot: int) -> tuple[int, np.ndarray]:
        """Return the slot's bundle index and its code-to-bin lookup array."""
        return self._places[slot]

    @cached_property
    def _places(self) -> dict[int, tuple[int, np.ndarray]]:
        return {
            slot: (bundle, bins)
            for bundle, table in enumerate(self.tables)
            for slot, bins in zip(self.slots[bundle], table.T, strict=True)
        }

    @cached_property
    def _unbundling(self) -> tuple[int, np.ndarray, np.ndarray]:
        """The maximum codes per bundle, and parallel arrays mapping flat code indices to bins."""
        width = max(map(len, self.tables))
        offsets = np.cumsum([0, *self.n_bins])
        sources = [
            bundle * width + np.arange(len(bins))
            for bundle, bins in self._places.values()
        ]
        targets = [
            offsets[slot] + bins.astype(int) for slot, (_, bins) in self._places.items()
        ]
        return width, np.concatenate(sources), np.concatenate(targets)

    def histogram(
        self, codes: np.ndarray, residuals: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return a (2, total bins) array of counts and residual sums for the given row indices."""
        width, sources, targets = self._unbundling
        # Pack the count (real) and residual (imaginary) together to accumulate both in one pass.
        per_code = np.zeros((len(codes), width), complex)
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            batch = rows[start : start + _ROWS_PER_BATCH]
            batch_codes = codes.take(batch, axis=1)
            weights = 1 + 1j * residuals[batch]
            if len(batch) < _SMALL_BATCH_ROWS:
                flat_indices = batch_codes + width * np.arange(len(codes))[:, None]
                np.add.at(
                    per_code.ravel(), flat_indices.ravel(), np.tile(weights, len(codes))
                )
            else:
                for sums, bundle_codes in zip(per_code, batch_codes, strict=True):
                    np.add.at(sums, bundle_codes.astype(np.intp), weights)
        per_bin = np.zeros(self.n_bins.sum(), complex)
        np.add.at(per_bin, targets, per_code.take(sources))
        return np.array([per_bin.real, per_bin.imag])
