"""Discretize input features into bin indices, the only representation that training needs."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, pmod, xxhash64

from swipesift.model.inputs import InputLayout
from swipesift.schema import ROW_ID

_MAX_DOUBLE = sys.float_info.max
# As in MLlib, bin edges are quantiles of about ``max_bins ** 2`` sampled rows, with this minimum.
_MIN_SAMPLE_ROWS = 10_000


def _build_slot_array(layout: InputLayout) -> Column:
    return expr(f"array({', '.join(slot.sql for slot in layout.slots)})")


def _to_slot_matrix(features: pa.Array, n_slots: int) -> np.ndarray:
    """Return one matrix row per slot, imputing missing values as in ``InputLayout.with_vector``."""
    values = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, n_slots)
    return np.nan_to_num(values.T.copy(), copy=False, nan=-_MAX_DOUBLE)


def _compute_bin_edges(samples: np.ndarray, n_bins: int) -> np.ndarray:
    """Return edges of roughly equal-frequency bins, at midpoints between adjacent values."""
    values, counts = np.unique(samples, return_counts=True)
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= n_bins:
        return midpoints
    midranks = (np.cumsum(counts) - counts / 2)[1:]
    steps = np.arange(1, n_bins)
    nearest_indices = np.searchsorted(midranks, steps * len(samples) / n_bins, "right")
    distinct_indices = np.maximum.accumulate(nearest_indices - steps) + steps
    return midpoints[distinct_indices[distinct_indices < len(midpoints)]]


@dataclass(frozen=True)
class Bins:
    """Bin edges (``borders``) and category count (``n_categories``, 0 if numeric) for each slot."""

    borders: Sequence[np.ndarray]
    n_categories: Sequence[int]

    @classmethod
    def fit(cls, df: DataFrame, layout: InputLayout, n_rows: int) -> "Bins":
        """Compute bin edges from the layout's ``inputs`` in ``df``, independent of partitioning."""
        n_bins = max(layout.max_categories, 2)
        n_slots = len(layout.slots)

        def pack_by_slot(batches):
            for batch in batches:
                packed = [
                    values.tobytes()
                    for values in _to_slot_matrix(batch["cells"], n_slots)
                ]
                yield pa.record_batch({"slot": range(n_slots), "values": packed})

        def compute_slot_edges(samples: pa.Table) -> pa.Table:
            edges = _compute_bin_edges(
                np.frombuffer(b"".join(samples["values"].to_pylist())), n_bins
            )
            return pa.table({"slot": samples["slot"][:1], "values": [edges.tobytes()]})

        is_sampled = pmod(xxhash64(*ROW_ID), lit(n_rows)) < max(
            n_bins**2, _MIN_SAMPLE_ROWS
        )
        schema = "slot long, values binary"
        edges_by_slot = dict(
            df.filter(is_sampled)
            .select(_build_slot_array(layout).alias("cells"))
            .mapInArrow(pack_by_slot, schema)
            .groupBy("slot")
            .applyInArrow(compute_slot_edges, schema)
            .collect()
        )
        n_categories = [slot.n_categories for slot in layout.slots]
        bin_edges = [
            np.arange(n - 1) + 0.5 if n else np.frombuffer(edges_by_slot[slot])
            for slot, n in enumerate(n_categories)
        ]
        return cls(bin_edges, n_categories)

    @property
    def sizes(self) -> np.ndarray:
        return np.array([len(edges) + 1 for edges in self.borders])

    @property
    def code_type(self) -> np.dtype:
        return np.min_scalar_type(self.sizes.max() - 1)

    def codes(self, layout: InputLayout) -> Column:
        """Pack the bin indices of a row's ``inputs`` as binary: a byte per slot, up to 256 bins."""
        edges, code_type = self.borders, self.code_type

        @arrow_udf("binary")
        def bin_codes(features: pa.Array) -> pa.Array:
            bin_indices = list(
                map(np.searchsorted, edges, _to_slot_matrix(features, len(edges)))
            )
            codes = np.array(bin_indices, code_type).T.tobytes()
            row_type = pa.binary(len(edges) * code_type.itemsize)
            rows = pa.Array.from_buffers(
                row_type, len(features), [None, pa.py_buffer(codes)]
            )
            return rows.cast(pa.binary())

        return bin_codes(_build_slot_array(layout))
