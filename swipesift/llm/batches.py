"""Vectorized Arrow helpers for processing text inside tasks, a few megabytes at a time."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from swipesift.llm.documents import TERM_CHARACTERS

_SLICE_BYTES = 4 * 1024 * 1024
_REGROUP_ROWS = 20_000


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with about ``n_bytes`` of ``text``, exceeding that by at most one text."""
    for batch in batches:
        slice_ids = (
            sizes_to_offsets(pc.binary_length(batch["text"]).to_numpy())[:-1] // n_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack(lists: pa.ListArray) -> pa.Array:
    """Serialize each list of integers to little-endian bytes."""
    items = lists.values.view(pa.binary(lists.values.type.byte_width)).cast(pa.binary())
    return pc.binary_join(to_list_array(lists.offsets, items), b"")


def lookup_indices(values: pa.Array, table: pa.Array) -> np.ndarray:
    """Return each value's index in ``table``, or -1 if missing. ``values`` must be distinct.

    The hash table is built on ``values`` because it is much smaller than ``table``.
    """
    matches = pc.index_in(table, values.cast(table.type)).fill_null(-1).to_numpy()
    indices = np.full(len(values), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def regroup_exploded(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Regroup ``posexplode`` output without a shuffle. The input must not have been shuffled.

    Yields batches of complete source rows, with the offsets where ``position`` resets to zero.
    """

    def find_row_starts(batch: pa.RecordBatch) -> np.ndarray:
        return np.flatnonzero(batch["position"].to_numpy() == 0)

    def concat_with_offsets(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(parts)
        return combined, np.append(find_row_starts(combined), len(combined))

    buffer, n_buffered = [], 0
    for batch in batches:
        if n_buffered >= _REGROUP_ROWS and len(row_starts := find_row_starts(batch)):
            yield concat_with_offsets([*buffer, batch.slice(0, row_starts[0])])
            buffer, n_buffered, batch = [], 0, batch.slice(row_starts[0])
        buffer.append(batch)
        n_buffered += len(batch)
    if n_buffered:
        yield concat_with_offsets(buffer)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def _of_lists(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode the non-empty items of each list."""
        items = lists.flatten()
        list_offsets = lists.offsets.to_numpy()
        non_empty = pc.binary_length(items).to_numpy() > 0
        encoded = items.filter(non_empty).dictionary_encode()
        offsets = sizes_to_offsets(non_empty)[list_offsets - list_offsets[0]]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        return cls._of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def terms(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase alphanumeric terms."""
        words = cls.between_spaces(texts)
        word_terms = pc.split_pattern_regex(
            pc.utf8_lower(words.vocabulary), f"[^{TERM_CHARACTERS}]+"
        )
        return cls._of_lists(words.spell_out(word_terms))

    @property
    def text_nos(self) -> np.ndarray:
        """The source text index of each element in ``codes``."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across processes."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def spell_out(self, expansions: pa.ListArray) -> pa.ListArray:
        """Map each word to its vocabulary entry's list and concatenate the lists per text."""
        expanded = expansions.take(self.codes)
        return to_list_array(expanded.offsets.to_numpy()[self.offsets], expanded.values)
