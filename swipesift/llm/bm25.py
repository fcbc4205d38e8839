"""Exact top-k BM25 search over a document-partitioned inverted index.

Each shard holds the posting lists of its own documents, so list length is bounded by shard size
even for frequent terms. Document frequencies and mean length are computed over the whole corpus.
Scores are therefore independent of sharding, and merging the per-shard top-k gives the exact
global top-k.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    collect_list,
    count,
    explode,
    inline,
    log1p,
    sort_array,
    struct,
)

from swipesift.llm.batches import Words, slice_text_batches
from swipesift.llm.block_max import PostingLists
from swipesift.llm.documents import deduplicate_by_id, texts
from swipesift.llm.sharded_search import (
    partition_by_shard,
    load_shards,
    save_shards,
    search_shards,
    build_shard_row,
)
from swipesift.operators.lookup import Lookup, attach, total_bytes
from swipesift.sources.scratch import materialize, short_lived_scratch

SHARD_BYTES = 32 * 1024 * 1024
_SHARD_SCHEMA = """shard int, doc_ids array<long>, lengths array<long>, terms array<long>,
    list_sizes array<int>, docs array<int>, counts array<int>"""


def _build_postings(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hash, text index and term frequency of each distinct (text, term) pair."""
    pairs, counts = np.unique(words.text_nos << 32 | words.codes, return_counts=True)
    terms = words.hashes().view(np.int64)[pairs & 0xFFFFFFFF]
    return terms, (pairs >> 32).astype(np.int32), counts.astype(np.int32)


def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the index row for one shard's ``(doc_id, text, shard)`` rows, if they have any terms."""
    parts, n_docs = [], 0
    for batch in slice_text_batches(batches):
        words = Words.terms(batch["text"])
        terms, docs, counts = _build_postings(words)
        ids = batch["doc_id"].to_numpy().copy()
        parts.append((ids, np.diff(words.offsets), terms, docs + n_docs, counts))
        n_docs = n_docs + len(batch)
        shard_id = batch["shard"][0].as_py()
    if not any(len(terms) for _, _, terms, _, _ in parts):
        return
    ids, lengths, terms, docs, counts = map(np.concatenate, zip(*parts, strict=True))
    parts.clear()
    # Documents of similar length have similar impacts, which keeps the block maxima tight.
    length_order = np.lexsort((ids, lengths))
    term_order = np.argsort(terms)
    unique_terms, list_sizes = np.unique(terms, return_counts=True)
    yield build_shard_row(
        shard_id,
        doc_ids=ids[length_order],
        lengths=lengths[length_order],
        terms=unique_terms,
        list_sizes=list_sizes.astype(np.int32),
        docs=np.argsort(length_order).astype(np.int32)[docs[term_order]],
        counts=counts[term_order],
    )


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        terms, query_indices, _ = _build_postings(Words.terms(batch["text"]))
        yield pa.record_batch(
            {"query_id": batch["doc_id"].take(query_indices), "term": terms}
        )


@dataclass(frozen=True)
class Bm25Index:
    """An inverted index of the lowercase alphanumeric terms in ``(doc_id, text)`` rows.

    For both documents and queries, text is never truncated and null text is treated as empty.
    Rows with a null id are dropped, and rows that share an id are deduplicated by keeping the
    maximum text. Empty documents count toward corpus statistics but never match.
    """

    shards: DataFrame
    n_shards: int
    n_docs: int
    n_terms: int

    @classmethod
    def build(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Bm25Index":
        """Build an index with about ``shard_bytes`` of text per shard, which bounds task memory."""
        unique_docs = deduplicate_by_id(texts(docs))
        n_docs, n_bytes = unique_docs.agg(count("*"), total_bytes(unique_docs)).first()
        n_shards = n_bytes // shard_bytes + 1
        partitioned = partition_by_shard(unique_docs, "doc_id", n_shards)
        shards = materialize(partitioned.mapInArrow(invert, _SHARD_SCHEMA))
        n_terms = shards.select(explode("lengths")).agg(F.sum("col")).first()[0]
        return cls(shards, n_shards, n_docs, n_terms or 0)

    def save(self, path: str) -> None:
        """Save the index, replacing any existing one only after the write completes."""
        stats = {
            "n_shards": self.n_shards,
            "n_docs": self.n_docs,
            "n_terms": self.n_terms,
        }
        save_shards(self.shards, stats, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Bm25Index":
        shards, stats = load_shards(spark, path)
        return cls(shards, **stats)

    def _weighted(self, queries: DataFrame) -> DataFrame:
        """Return each query's ``terms`` that occur in the corpus, with their IDF as ``weights``."""
        query_terms = deduplicate_by_id(texts(queries)).mapInArrow(
            _extract_query_terms, "query_id long, term long"
        )
        query_terms = materialize(query_terms)
        term_lookup = Lookup.compute(query_terms.select("term").distinct(), "term")
        list_sizes = self.shards.select(
            "shard", inline(arrays_zip("terms", "list_sizes"))
        )
        list_sizes = list_sizes.toDF("shard", "term", "size")
        doc_freq = F.sum("size")
        idf = log1p((self.n_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        matched = attach(list_sizes, term_lookup, how="left_semi", spread_by=["shard"])
        weights = Lookup.compute(
            matched.groupBy("term").agg(idf.alias("weight")), "term"
        )
        pairs = sort_array(collect_list(struct("term", "weight")))
        return (
            attach(query_terms, weights, how="inner", spread_by=["query_id"])
            .groupBy("query_id")
            .agg(pairs["term"].alias("terms"), pairs["weight"].alias("weights"))
        )

    def search(
        self, queries: DataFrame, k: int, k1: float = 1.2, b: float = 0.75
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``doc_id`` and ``score``.

        Queries are ``(doc_id, text)`` rows. Each distinct query term that occurs ``f`` times in a
        document adds ``idf * f * (k1 + 1) / (f + k1 * (1 - b + b * length / mean length))``,
        to within 2**-36, where ``idf = ln(1 + (N - n + 0.5) / (n + 0.5))`` for a term in ``n`` of
        ``N`` documents. Ties go to the smaller id. Documents that share no term with a query are
        not returned, so an empty query produces no rows.
        """
        with short_lived_scratch(queries.sparkSession) as persist_result:
            weighted_queries = persist_result(self._weighted(queries))
        mean_length = self.n_terms / max(self.n_docs, 1)
        open_shard = partial(PostingLists, k1=k1, b=b, mean_length=mean_length, k=k)
        hits = search_shards(
            self.shards, self.n_shards, weighted_queries, open_shard, k
        )
        return hits.withColumnRenamed("item_id", "doc_id")
