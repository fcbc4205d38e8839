"""Approximate nearest neighbour search using stable projections and a kd-tree (Sun et al., 2014).

Vectors are projected onto a few Gaussian directions. The squared distance between two projections
is then the true squared distance times a chi-square variable. A query visits the cells of a kd-tree
over the projections, nearest first, and verifies candidates against the original vectors. It stops
once the projected distance is so large that, under the chi-square distribution, anything closer
than its k-th hit has very likely been visited already.

Similarity is the inner product. An extra coordinate maps a shard's vectors onto a sphere, where a
larger inner product means a smaller distance (Neyshabur and Srebro, 2015).
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size

from swipesift.llm.batches import sizes_to_offsets
from swipesift.llm.documents import deduplicate_by_id
from swipesift.llm.sharded_search import (
    partition_by_shard,
    load_shards,
    save_shards,
    search_shards,
    build_shard_row,
)
from swipesift.sources.scratch import materialize

# Well above the rounding error of matrix products, relative to the largest possible product.
_ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile for even ``dof``, where the tail is a Poisson sum."""

    def tail_probability(x: float) -> float:
        return math.exp(-x / 2) * sum(
            (x / 2) ** n / math.factorial(n) for n in range(dof // 2)
        )

    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if tail_probability(mid) > 1 - probability else (low, mid)
        )
    return high


@dataclass(frozen=True)
class Projection:
    """Settings for the random projection index.

    Each true neighbour is found with probability at least ``confidence``, regardless of the data.
    ``shard_components`` is the approximate number of vector components per shard, which bounds
    task memory.
    """

    n_directions: int = 12
    confidence: float = 0.95
    cell_size: int = 64
    shard_components: int = 1_000_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.n_directions < 2
            or self.n_directions % 2
            or not 0 < self.confidence < 1
        ):
            raise ValueError(
                "need an even number of directions and a confidence between 0 and 1"
            )

    def project(self, vectors: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
        """Map vectors with norm at most ``radius`` onto the unit sphere, then project them."""
        scaled = vectors / radius
        extra_coord = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(axis=1)))
        shape = vectors.shape[1] + 1, self.n_directions
        return np.column_stack([scaled, extra_coord]) @ np.random.default_rng(
            self.seed
        ).normal(size=shape)


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _iter_kd_leaves(
    points: np.ndarray, rows: np.ndarray, cell_size: int
) -> Iterator[np.ndarray]:
    """Yield the row indices of each kd-tree leaf, splitting at the median of the widest axis."""
    if len(rows) <= cell_size:
        yield rows
        return
    split_axis = np.ptp(points[rows], axis=0).argmax()
    mid = len(rows) // 2
    for child_rows in np.split(
        rows[np.argpartition(points[rows, split_axis], mid)], [mid]
    ):
        yield from _iter_kd_leaves(points, child_rows, cell_size)


class _TopKHits:
    """Track the top ``k`` hits and the minimum qualifying score for each query in a batch."""

    def __init__(self, floors: np.ndarray, k: int) -> None:
        self.floors, self.k = floors.copy(), k
        self.hits = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def add(self, new_hits: list[tuple[np.ndarray, ...]]) -> None:
        rows, ids, scores = map(np.concatenate, zip(self.hits, *new_hits, strict=True))
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
        top_k = order[ranks < self.k]
        kth = order[ranks == self.k - 1]
        self.hits = rows[top_k], ids[top_k], scores[top_k]
        np.maximum.at(self.floors, rows[kth], scores[kth])


class _Shard:
    """A searchable shard of vectors with the same dimension, ordered by kd-tree cell."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        points: np.ndarray,
        cell_bounds: np.ndarray,
        settings: Projection,
        k: int,
    ) -> None:
        self.ids = ids
        self.bounds = cell_bounds
        self.settings = settings
        self.k = k
        self.vectors = vectors.reshape(len(ids), -1)
        self.points = points.reshape(len(ids), -1)
        self.radius = _l2_norms(self.vectors).max()
        self.lows = np.minimum.reduceat(self.points, cell_bounds[:-1])
        self.highs = np.maximum.reduceat(self.points, cell_bounds[:-1])
        self.stopping_ratio = chi_square_quantile(
            settings.confidence, settings.n_directions
        )

    def _cell_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each cell's bounding box."""
        axes = zip(points.T[:, :, None], self.lows.T, self.highs.T, strict=True)
        return sum(
            np.square(coords - np.clip(coords, low, high)) for coords, low, high in axes
        )

    def search(
        self, queries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        dim = self.vectors.shape[1]
        valid_indices = np.flatnonzero(
            pc.list_value_length(queries["vector"]).to_numpy() == dim
        )
        valid_queries = queries.take(valid_indices)
        query_ids = valid_queries["query_id"].to_numpy()
        vectors = valid_queries["vector"].values.to_numpy().reshape(-1, dim)
        points = self.settings.project(vectors, _l2_norms(vectors)[:, None])
        max_scores = _l2_norms(vectors) * self.radius
        top_k = _TopKHits(valid_queries["floor_score"].to_numpy(), self.k)

        def search_cell(
            cell: int, rows: np.ndarray, max_distances: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            cell_slice = slice(*self.bounds[cell : cell + 2])
            ids = self.ids[cell_slice]
            cell_points = self.points[cell_slice]
            cell_vectors = self.vectors[cell_slice]
            partial_distances = (
                np.square(points[rows]).sum(axis=1)[:, None]
                - 2 * points[rows] @ cell_points.T
            )
            is_candidate = (
                partial_distances + np.square(cell_points).sum(axis=1)
                <= max_distances[rows, None]
            )
            rows = rows[is_candidate.any(axis=1)]
            is_candidate = is_candidate[is_candidate.any(axis=1)]
            min_scores = top_k.floors[rows] - _ROUNDING_TOLERANCE * max_scores[rows]
            is_candidate &= query_ids[rows, None] != ids
            is_hit = is_candidate & (
                vectors[rows] @ cell_vectors.T >= min_scores[:, None]
            )
            query_idx, item_idx = np.nonzero(is_hit)
            # Sum row by row so identical vectors get identical scores wherever they are stored.
            return (
                rows[query_idx],
                ids[item_idx],
                (vectors[rows[query_idx]] * cell_vectors[item_idx]).sum(axis=1),
            )

        distances = self._cell_distances(points)
        cell_order = np.argsort(distances, axis=1, kind="stable")
        n_visited = 0
        while True:
            kth_distance = 2 - 2 * top_k.floors / max_scores
            max_distances = self.stopping_ratio * (kth_distance + _ROUNDING_TOLERANCE)
            next_cells = cell_order[:, n_visited : 2 * n_visited + 1]
            rows, cols = np.nonzero(
                np.take_along_axis(distances, next_cells, 1) <= max_distances[:, None]
            )
            if len(rows) == 0:
                rows, ids, scores = top_k.hits
                return valid_indices[rows], ids, scores
            cells = next_cells[rows, cols]
            rows_by_cell = np.split(
                rows[np.argsort(cells)], np.cumsum(np.bincount(cells))[:-1]
            )
            top_k.add(
                [
                    search_cell(cell, rows, max_distances)
                    for cell, rows in enumerate(rows_by_cell)
                    if len(rows)
                ]
            )
            n_visited += next_cells.shape[1]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for finite, non-zero vectors, deduplicated by id."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    valid_df = vectors.filter(is_finite & exists(vector, lambda x: x != 0))
    return deduplicate_by_id(
        valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))
    )


@dataclass(frozen=True)
class ProjectionIndex:
    """An index of ``(vec_id, embedding)`` rows with one kd-tree per shard. Needs no training.

    Indexed rows and queries are both skipped if the id is null or the vector is null, empty, zero,
    or has a null or non-finite component. Rows are deduplicated by id, keeping the greatest vector.
    Only vectors with the same dimension are compared.
    """

    shards: DataFrame
    n_shards: int
    settings: Projection

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: Projection = Projection()
    ) -> "ProjectionIndex":
        def build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            table = table.sort_by("vec_id")
            shard_vectors = (
                pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), -1)
            )
            points = settings.project(shard_vectors, _l2_norms(shard_vectors).max())
            cells = list(
                _iter_kd_leaves(points, np.arange(len(table)), settings.cell_size)
            )
            order = np.concatenate(cells)
            shard_row = build_shard_row(
                key[0].as_py(),
                ids=table["vec_id"].to_numpy()[order],
                vectors=shard_vectors[order],
                points=points[order],
                cell_bounds=sizes_to_offsets([len(cell) for cell in cells]),
            )
            return pa.table(shard_row)

        valid_df = _filter_valid_vectors(vectors).withColumn("width", size("vector"))
        n_shards = (
            valid_df.agg(F.sum("width")).first()[0] or 0
        ) // settings.shard_components + 1
        groups = partition_by_shard(valid_df, "vec_id", n_shards).groupBy(
            "shard", "width"
        )
        schema = """shard int, ids array<long>, vectors array<double>, points array<double>,
            cell_bounds array<long>"""
        return cls(
            materialize(groups.applyInArrow(build_shard, schema)), n_shards, settings
        )

    def save(self, path: str) -> None:
        """Save the index, replacing any existing one only after the write completes."""
        metadata = {"n_shards": self.n_shards, "settings": asdict(self.settings)}
        save_shards(self.shards, metadata, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProjectionIndex":
        shards, metadata = load_shards(spark, path)
        return cls(shards, metadata["n_shards"], Projection(**metadata["settings"]))

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the double-precision inner product, with ties broken by the smaller id. A query
        never matches its own id, and matches all other vectors if there are at most ``k``.
        """
        valid_queries = materialize(
            _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        open_shard = partial(_Shard, settings=self.settings, k=k)
        hits = search_shards(self.shards, self.n_shards, valid_queries, open_shard, k)
        return hits.withColumnRenamed("item_id", "vec_id")
