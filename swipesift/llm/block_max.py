"""Block-max WAND over the posting lists of one shard (Broder et al., 2003; Ding and Suel, 2011).

Cursor movement is vectorized. A query's short lists are scanned in full, which is cheap. Cursors
on its long lists, which hold nearly all postings, advance lazily. A document is

1. selected as a *pivot* if its short-list score plus the long lists' maxima reaches the threshold,
2. retained if it still reaches the threshold using only the maxima of its own blocks, and
3. only then fully scored, by advancing the long-list cursors to it.

Pivots are scored in small batches, highest upper bound first. Each batch can raise the threshold,
which prunes more pivots.

Most queries use the same common lists, so their contribution to the bounds is computed for many
queries in one matrix product, in single precision and rounded up. Full scores never depend on
that product.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from swipesift.llm.batches import sizes_to_offsets

# Blocks are document ranges shared by all posting lists.
BLOCK_DOCS = 8
# A list is long (or common) if it covers at least 1 in N documents. This bounds their dense size.
_LONG_LIST_RARITY, _COMMON_LIST_RARITY = 7, 14
_QUERIES_PER_PRODUCT = 128
# Term scores are rounded up to fixed-point values. Their sums are then exact in any order, so
# identical documents tie regardless of their shard.
_SCORE_SCALE = 2.0**36


class _RaggedArray:
    """Variable-length array segments, gathered with one copy per segment instead of per item."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
        self._runs = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        self._dtype = values.dtype

    def joined(self, indices: pa.Array, n_items: int) -> np.ndarray:
        return np.frombuffer(
            self._runs.take(indices).buffers()[2], self._dtype, n_items
        )


class PostingLists:
    """A shard's posting lists with their BM25 impact scores.

    ``n_scored`` counts fully scored documents. ``n_read`` counts the postings read for individual
    queries, excluding the shared common lists.
    """

    def __init__(
        self,
        doc_ids: np.ndarray,
        lengths: np.ndarray,
        terms: np.ndarray,
        list_sizes: np.ndarray,
        docs: np.ndarray,
        counts: np.ndarray,
        k1: float,
        b: float,
        mean_length: float,
        k: int,
    ) -> None:
        self.doc_ids = doc_ids
        self.terms = terms
        self.k = k
        self.sizes = list_sizes
        self.starts = sizes_to_offsets(list_sizes)
        self.impacts = (k1 * (1 - b + b * lengths / mean_length))[docs] + counts
        np.divide(counts * (k1 + 1), self.impacts, out=self.impacts)
        self._doc_runs = _RaggedArray(np.ascontiguousarray(docs), self.starts)
        self._impact_runs = _RaggedArray(self.impacts, self.starts)

        is_long = list_sizes >= max(BLOCK_DOCS, len(doc_ids) / _LONG_LIST_RARITY)
        is_common = list_sizes >= max(BLOCK_DOCS, len(doc_ids) / _COMMON_LIST_RARITY)
        common_lists = np.concatenate(
            [np.flatnonzero(is_long), np.flatnonzero(is_common & ~is_long)]
        )
        self.n_long = is_long.sum()
        self.column = np.full(len(terms), -1, np.int32)
        self.column[common_lists] = np.arange(len(common_lists))
        # Store common lists as a dense matrix for constant-time lookup by document.
        self.unpacked = np.zeros((len(doc_ids), len(common_lists)))
        for column, list_idx in enumerate(common_lists):
            postings = slice(*self.starts[list_idx : list_idx + 2])
            self.unpacked[docs[postings], column] = self.impacts[postings]
        self.leading = self.unpacked[:, self.n_long :].astype(np.float32)
        long_impacts = self.unpacked[:, : self.n_long].astype(np.float32)
        self.block_maxima = np.maximum.reduceat(
            long_impacts, np.arange(0, len(doc_ids), BLOCK_DOCS)
        )
        self.list_maxima = self.block_maxima.max(axis=0)
        self.n_scored = self.n_read = 0

    def _rare_scores(self, list_indices: np.ndarray, weights: np.ndarray) -> np.ndarray:
        selected = pa.array(list_indices)
        scores = np.repeat(weights, self.sizes[list_indices])
        scores *= self._impact_runs.joined(selected, len(scores))
        docs = self._doc_runs.joined(selected, len(scores))
        self.n_read += len(scores)
        return np.bincount(docs, np.ceil(scores, out=scores), len(self.doc_ids))

    def _best_pivots(
        self,
        pivots: np.ndarray,
        bounds: np.ndarray,
        threshold: float,
        rare_scores: np.ndarray,
        common_weights: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        (columns,) = common_weights.nonzero()
        weights = common_weights[columns]
        n_common = len(common_weights)
        ids = self.doc_ids[:0]
        scores = np.empty(0)
        batch_size = 2 * self.k
        while (is_candidate := bounds >= threshold).any():
            pivots = pivots[is_candidate]
            bounds = bounds[is_candidate]
            selected = np.argpartition(-bounds, min(batch_size, len(bounds)) - 1)[
                :batch_size
            ]
            docs = pivots[selected]
            impacts = self.unpacked.take(docs[:, None] * n_common + columns)
            common_scores = np.ceil(impacts * weights).sum(axis=1)
            ids = np.concatenate([ids, self.doc_ids[docs]])
            scores = np.concatenate([scores, rare_scores[docs] + common_scores])
            eligible = np.flatnonzero(scores >= threshold)
            top_indices = eligible[
                np.lexsort((ids[eligible], -scores[eligible]))[: self.k]
            ]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(top_indices) == self.k:
                threshold = scores[-1]
            bounds[selected], batch_size = 0, batch_size * 4
            self.n_scored += len(docs)
        return ids, scores / _SCORE_SCALE

    def _top_k_each(
        self,
        sizes: Sequence[int],
        terms: np.ndarray,
        weights: np.ndarray,
        min_scores: Sequence[float],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``top_k`` per query, given flattened distinct ``terms`` and per-query ``sizes``."""
        unique_terms, inverse = np.unique(terms, return_inverse=True)
        positions = np.searchsorted(self.terms, unique_terms).clip(
            max=len(self.terms) - 1
        )
        in_shard = (self.terms[positions] == unique_terms)[inverse]
        list_indices = positions[inverse[in_shard]]
        weights = weights[in_shard] * _SCORE_SCALE
        query_indices = np.repeat(np.arange(len(sizes)), sizes)[in_shard]
        columns = self.column[list_indices]

        is_rare = columns < 0
        n_common = self.unpacked.shape[1]
        common_weights = np.zeros((len(sizes), n_common))
        common_weights[query_indices[~is_rare], columns[~is_rare]] = weights[~is_rare]
        offsets = np.searchsorted(query_indices[is_rare], np.arange(len(sizes) + 1))
        list_indices = list_indices[is_rare]
        weights = weights[is_rare]

        # The margin exceeds the worst-case float32 rounding error for a dot product of this length.
        margin = (n_common + 4) * float(np.finfo(np.float32).eps)
        inflated = (common_weights * (1 + margin)).astype(np.float32)
        long_weights = inflated[:, : self.n_long]
        leading_bounds = inflated[:, self.n_long :] @ self.leading.T
        list_bounds = (long_weights @ self.list_maxima).astype(float) + 2 * n_common
        block_bounds = (long_weights @ self.block_maxima.T).astype(float)
        block_bounds += 2 * np.count_nonzero(common_weights, axis=1)[:, None]

        for i, min_score in enumerate(min_scores):
            term_slice = slice(offsets[i], offsets[i + 1])
            threshold = max(min_score * _SCORE_SCALE, 1)
            rare_scores = self._rare_scores(
                list_indices[term_slice], weights[term_slice]
            )
            short_bounds = rare_scores + leading_bounds[i]
            pivots = np.flatnonzero(short_bounds >= threshold - list_bounds[i])
            bounds = short_bounds.take(pivots) + block_bounds[i].take(
                pivots // BLOCK_DOCS
            )
            yield self._best_pivots(
                pivots, bounds, threshold, rare_scores, common_weights[i]
            )

    def top_k(
        self, terms: np.ndarray, weights: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores of the top-k matching documents scoring at least ``min_score``."""
        return next(self._top_k_each([len(terms)], terms, weights, [min_score]))

    def search(
        self, queries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        results = []
        for start in range(0, len(queries), _QUERIES_PER_PRODUCT):
            batch = queries.slice(start, _QUERIES_PER_PRODUCT)
            sizes = np.diff(batch["terms"].offsets.to_numpy())
            terms, weights = (
                batch[name].flatten().to_numpy() for name in ("terms", "weights")
            )
            results += self._top_k_each(
                sizes, terms, weights, batch["floor_score"].to_numpy()
            )
        query_indices = np.repeat(
            np.arange(len(results)), [len(ids) for ids, _ in results]
        )
        return query_indices, *map(np.concatenate, zip(*results, strict=True))
