"""Near-duplicate document detection using MinHash with LSH banding (Broder, 1997).

Documents with identical shingle sets are first collapsed into one node, so exact duplicates add
no further cost. Nodes whose signatures match in any band are candidate pairs. Candidates are
filtered on their full signatures, then verified on the shingle sets, so there are no false
positives.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from pyspark.sql.types import StructType

from swipesift.llm.batches import (
    Words,
    to_list_array,
    sizes_to_offsets,
    slice_text_batches,
)
from swipesift.llm.buckets import find_bucket_components, find_shared_buckets
from swipesift.llm.documents import (
    DOCUMENT_KEY,
    corpus_sort_key,
    select_keyed_texts,
    row_as_struct,
)
from swipesift.operators.lookup import Lookup, attach, join_unsalted
from swipesift.sources.scratch import materialize, short_lived_scratch

# Maximum probability that the signature filter rejects a pair that meets the threshold.
_SIGNATURE_MISS_PROBABILITY = 1e-9
# Chunk size that keeps the shingles-by-hash-functions matrix in the CPU cache.
_SHINGLES_PER_STEP = 256
# 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings. ``similarity`` is the minimum Jaccard similarity of matching documents.

    A pair with similarity ``s`` matches in no band with probability
    ``(1 - s ** band_size) ** n_bands``: by default 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9.
    A lower threshold needs shorter bands.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.band_size

    def least_agreement(self) -> int:
        """Return how many signature positions almost surely match for a pair at the threshold."""
        n, p = self.n_hashes, self.similarity
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, cum_prob in enumerate(cdf)
            if cum_prob > _SIGNATURE_MISS_PROBABILITY
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.between_spaces(pc.ascii_lower(texts))
        hashes = words.hashes()[words.codes]
        shingle_sets = []
        for start, end in pairwise(words.offsets):
            width = max(1, min(self.shingle_words, end - start))
            shingles = np.zeros(end - start - width + 1, np.uint64)
            for pos in range(start, start + width):
                shingles = (
                    shingles ^ hashes[pos : pos + len(shingles)]
                ) * _HASH_MULTIPLIER
                shingles ^= shingles >> np.uint64(29)
            shingles.sort()
            shingle_sets.append(
                np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))
            )
        return shingle_sets

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature using multiply-add-shift universal hashing."""
        rng = np.random.default_rng(self.seed)
        multipliers, addends = rng.integers(0, 2**64, (2, self.n_hashes), np.uint64)
        min_hashes = np.full((len(shingle_sets), self.n_hashes), 2**64 - 1, np.uint64)
        for signature, shingles in zip(min_hashes, shingle_sets, strict=True):
            keys = (shingles >> np.uint64(32))[:, None]
            for start in range(0, len(keys), _SHINGLES_PER_STEP):
                hashed = keys[start : start + _SHINGLES_PER_STEP] * multipliers
                hashed += addends
                np.minimum(signature, hashed.min(axis=0), out=signature)
        return (min_hashes >> np.uint64(32)).astype(np.uint32)


def _compute_band_keys(signatures: np.ndarray, n_bands: int) -> pa.ListArray:
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64) * _HASH_MULTIPLIER
    for pos in range(bands.shape[2]):
        keys = (keys ^ bands[:, :, pos]) * _HASH_MULTIPLIER
        keys ^= keys >> np.uint64(29)
    return to_list_array(
        np.arange(len(signatures) + 1) * n_bands, keys.view(np.int64).ravel()
    )


def _compute_sketches(keyed_docs: DataFrame, settings: MinHash) -> DataFrame:
    """Compute each row's shingle count, shingle set digest and one LSH bucket per band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = settings.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": _compute_band_keys(
                        settings.signatures(shingle_sets), settings.n_bands
                    ),
                }
            )

    schema = "doc_id long, text_hash long, n_shingles long, set_digest binary, buckets array<long>"
    return keyed_docs.mapInArrow(sketch_batches, schema)


def _build_candidate_lookup(
    keyed_docs: DataFrame, members: DataFrame, settings: MinHash
) -> Lookup:
    """Build a lookup of the candidates' signatures and shingle sets.

    These are recomputed for the candidates to avoid storing them for every document.
    """

    def compute_details(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingle_sets = settings.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "signature": [
                        sig.tobytes() for sig in settings.signatures(shingle_sets)
                    ],
                    "shingles": [shingles.tobytes() for shingles in shingle_sets],
                }
            )

    candidate_keys = members.select("node.doc_id", "node.text_hash").distinct()
    candidates = join_unsalted(
        keyed_docs, Lookup.compute(candidate_keys, *DOCUMENT_KEY), "left_semi"
    )
    schema = "doc_id long, text_hash long, signature binary, shingles binary"
    details_df = candidates.distinct().mapInArrow(compute_details, schema)
    detail = struct("signature", "shingles").alias("detail")
    return Lookup.compute(
        details_df.select(corpus_sort_key().alias("node"), detail), "node"
    )


def _find_spanning_edges(
    left: list[dict], right: list[dict], threshold: Fraction, min_matches: int
) -> Iterator[tuple[int, int]]:
    """Yield a tile's verified (left, right) index pairs, skipping already connected groups."""
    members = left + right
    n_left = len(left)
    group_ids = {}
    groups = np.array(
        [group_ids.setdefault((*m["group"].values(),), len(group_ids)) for m in members]
    )
    signatures = np.stack(
        [np.frombuffer(m["detail"]["signature"], np.uint32) for m in members]
    )
    shingle_sets = [np.frombuffer(m["detail"]["shingles"], np.uint64) for m in members]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = sizes_to_offsets(sizes)
    unique_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    right_codes = codes[offsets[n_left] :]
    right_offsets = offsets[n_left:-1] - offsets[n_left]
    for left_idx in range(n_left):
        n_matches = np.count_nonzero(
            signatures[n_left:] == signatures[left_idx], axis=1
        )
        is_candidate = (n_matches >= min_matches) & (
            groups[n_left:] != groups[left_idx]
        )
        if not is_candidate.any():
            continue
        in_left_set = np.zeros(len(unique_shingles), np.int64)
        in_left_set[codes[offsets[left_idx] : offsets[left_idx + 1]]] = 1
        intersection = np.add.reduceat(in_left_set[right_codes], right_offsets)
        union = sizes[left_idx] + sizes[n_left:] - intersection
        is_similar = intersection * threshold.denominator >= union * threshold.numerator
        neighbours = np.flatnonzero(is_candidate & is_similar)
        matched_groups, first_indices = np.unique(
            groups[n_left + neighbours], return_index=True
        )
        groups[np.isin(groups, matched_groups)] = groups[left_idx]
        yield from ((left_idx, right_idx) for right_idx in neighbours[first_indices])


def _verify_candidate_pairs(tiles: DataFrame, settings: MinHash) -> DataFrame:
    threshold = Fraction(settings.similarity).limit_denominator(10**6)
    min_matches = settings.least_agreement()

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = []
            for sides in zip(batch["left"], batch["right"], strict=True):
                left, right = (side.as_py() for side in sides)
                for left_idx, right_idx in _find_spanning_edges(
                    left, right, threshold, min_matches
                ):
                    edges.append(
                        {"a": left[left_idx]["group"], "b": right[right_idx]["group"]}
                    )
            arrow_type = batch["left"].type.value_type["group"].type
            yield pa.RecordBatch.from_pylist(
                edges, pa.schema({"a": arrow_type, "b": arrow_type})
            )

    node_type = tiles.schema["left"].dataType.elementType["group"].dataType
    return tiles.mapInArrow(
        build_edges, StructType().add("a", node_type).add("b", node_type)
    )


def _assign_component_roots(docs: DataFrame, settings: MinHash) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``root``, the first document in its component."""
    keyed_docs = select_keyed_texts(docs)
    sketches = materialize(_compute_sketches(keyed_docs, settings))
    representatives = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles", "buckets")
        .agg(F.min(corpus_sort_key()).alias("node"), count("*").alias("n_rows"))
    )
    n_bytes = (col("n_shingles") * 8).alias("n_bytes")
    members = find_shared_buckets(representatives, col("buckets"), n_bytes)
    roots = find_bucket_components(
        members,
        _build_candidate_lookup(keyed_docs, members, settings),
        partial(_verify_candidate_pairs, settings=settings),
    )
    duplicate_roots = (
        join_unsalted(representatives, Lookup.compute(roots, "node"))
        .filter("n_rows > 1 OR root IS NOT NULL")
        .select("set_digest", coalesce("root", "node").alias("root"))
    )
    joined = attach(
        sketches, Lookup.compute(duplicate_roots, "set_digest"), spread_by=DOCUMENT_KEY
    )
    root = coalesce("root", corpus_sort_key()).alias("root")
    return joined.select(*DOCUMENT_KEY, "n_shingles", root)


def find_near_duplicate_groups(
    docs: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Assign each ``(doc_id, text)`` row to a connected component of near duplicates.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the component) and
    ``kept`` (whether that is the row's own id). Rows with duplicate ids are each evaluated on their
    own text. Null ids sort last, so ``component_id`` is null only if the component has no other id.

    Text is split on ASCII whitespace with A-Z lowercased, and is never truncated. A text shorter
    than a shingle forms a single shingle; a null or blank text has none and matches nothing.
    """
    with short_lived_scratch(docs.sparkSession) as persist_result:
        doc_roots = persist_result(_assign_component_roots(docs, settings))
    component_id = col("root.doc_id")
    is_kept = component_id.eqNullSafe(col("doc_id"))
    return doc_roots.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_groups`` group, with all columns unchanged.

    Ties on the smallest id are broken by text hash, then by taking the smallest row.
    """
    with short_lived_scratch(docs.sparkSession) as persist_result:
        root_docs = _assign_component_roots(docs, settings).filter(
            col("root") == corpus_sort_key()
        )
        root_counts = persist_result(root_docs.groupBy(*DOCUMENT_KEY).count())

    def select_root_rows(condition: str) -> DataFrame:
        root_keys = Lookup.measure(
            root_counts.filter(condition).drop("count"), *DOCUMENT_KEY
        )
        rows = select_keyed_texts(docs, row_as_struct())
        return (
            rows.limit(0)
            if root_keys.is_empty
            else join_unsalted(rows, root_keys, "left_semi")
        )

    deduplicated = (
        select_root_rows("count > 1")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.min("row").alias("row"))
    )
    return (
        select_root_rows("count = 1")
        .select("row")
        .union(deduplicated.select("row"))
        .select("row.*")
    )
