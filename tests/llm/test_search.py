"""Tests for vector and text search against brute-force scoring."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from swipesift.llm import queries
from swipesift.llm.block_max import PostingLists
from swipesift.llm.bm25 import Bm25Index, invert
from swipesift.llm.projection_search import (
    Projection,
    ProjectionIndex,
    chi_square_quantile,
)
from swipesift.sources.tables import create_local_df
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tests.llm.plain import terms
from tests.support import stopping_at_record


def embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def ranked_ids_by_query(hits) -> dict[int, list[int]]:
    ranked_ids = defaultdict(list)
    for query_id, rank, item_id, _ in sorted(hits):
        ranked_ids[query_id].append(item_id)
        assert rank == len(ranked_ids[query_id])
    return ranked_ids


def recall_at_k(hits, vectors: dict[int, list[float]], k: int) -> float:
    for query_id, _, vec_id, score in hits:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    recalls = []
    for query_id, hit_ids in ranked_ids_by_query(hits).items():
        scores = {
            i: np.dot(vectors[query_id], v) for i, v in vectors.items() if i != query_id
        }
        assert len(hit_ids) == k
        recalls.append(len(set(hit_ids) & set(sorted(scores, key=scores.get)[-k:])) / k)
    return float(np.mean(recalls))


def test_chi_square_quantiles_match_known_values():
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


def test_recall_increases_with_early_stopping_confidence(spark):
    points = np.random.default_rng(1).normal(size=(2000, 24))
    scales = np.linspace(0.9, 1.1, len(points)) / np.linalg.norm(points, axis=1)
    vectors = dict(enumerate((points * scales[:, None]).tolist()))
    df = embeddings(spark, vectors.items())
    recalls = []
    for confidence in (0.05, Projection().confidence):
        config = Projection(confidence=confidence, shard_components=4000)
        index = ProjectionIndex.build(df, config)
        assert index.n_shards > 8
        hits = index.search(df.filter("vec_id % 50 = 0"), 10).collect()
        recalls.append(recall_at_k(hits, vectors, 10))
    assert recalls[0] < 0.9 < recalls[1]


def test_vector_search_breaks_ties_by_smaller_id(spark):
    rng = np.random.default_rng(2)
    duplicate_vector = rng.normal(size=33).tolist()
    vectors = (
        duplicate_vector if i % 3 == 0 else rng.normal(size=33) / 9 for i in range(600)
    )
    df = embeddings(spark, enumerate(vectors))
    index = ProjectionIndex.build(df, Projection(shard_components=2000))
    actual = ranked_ids_by_query(
        index.search(df.filter("vec_id IN (3, 300)"), 4).collect()
    )
    assert actual == {3: [0, 6, 9, 12], 300: [0, 3, 6, 9]}


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-5.0, 1.0]),
        (3, [0.0, 1e-30]),
        (3, [2.0, 2.0]),
        (3, [2.0, 2.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        (4, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    df = embeddings(spark, rows)
    assert sorted(ProjectionIndex.build(df).search(df, 20).collect()) == [
        (1, 1, 3, 2.0),
        (1, 2, 2, -5.0),
        (2, 1, 1, -5.0),
        (2, 2, 3, -8.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, -8.0),
    ]


def test_vector_query_reaches_90_percent_recall(spark, small_dir):
    vectors = dict(queries.read(spark, small_dir, "embeddings").drop("label").collect())
    hits = queries.nearest_embeddings(spark, small_dir)
    expected_schema = ["query_id bigint", "rank int", "vec_id bigint", "score double"]
    assert list(map(" ".join, hits.dtypes)) == expected_schema
    assert set(ranked_ids_by_query(hits.collect())) == {
        i for i in vectors if i % 20 == 0
    }
    assert recall_at_k(hits.collect(), vectors, 20) >= 0.9


def reference_bm25(texts: dict[int, str | None], query_id: int, k: int) -> list[tuple]:
    term_freqs = {doc_id: Counter(terms(text)) for doc_id, text in texts.items()}
    mean_length = sum(tf.total() for tf in term_freqs.values()) / len(term_freqs)
    doc_freqs = Counter(term for tf in term_freqs.values() for term in tf)

    def score_term(term: str, tf: Counter) -> float:
        idf = math.log(
            1 + (len(term_freqs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        return (
            idf
            * tf[term]
            * 2.2
            / (tf[term] + 1.2 * (0.25 + 0.75 * tf.total() / mean_length))
        )

    scores = {
        doc_id: math.fsum(
            score_term(term, tf) for term in tf.keys() & term_freqs[query_id].keys()
        )
        for doc_id, tf in term_freqs.items()
    }
    top_k = sorted(
        filter(scores.get, scores), key=lambda doc_id: (-scores[doc_id], doc_id)
    )[:k]
    return [
        (query_id, rank, doc_id, scores[doc_id])
        for rank, doc_id in enumerate(top_k, start=1)
    ]


def test_sharded_bm25_matches_exact_top_k_on_edge_case_rows(spark, as_if_huge):
    rng = random.Random(3)
    duplicate_text = random_text(rng, 25)
    rows = [
        (i, duplicate_text if i % 3 == 0 else random_text(rng, rng.randint(1, 90)))
        for i in range(900)
    ]
    rows += [row for row in edge_case_rows() if row[0] != -7]
    texts = {
        i: max(text or "" for j, text in rows if j == i)
        for i, _ in rows
        if i is not None
    }
    query_ids = [3, 4, 5, 600, 9000, 9001, 9003, 9004, 9005]

    docs = documents(spark, rows)
    index = Bm25Index.build(docs, shard_bytes=60_000)
    assert index.n_shards > 8
    expected = [
        hit for query_id in query_ids for hit in reference_bm25(texts, query_id, 7)
    ]
    assert_same_rows(
        index.search(docs.filter(docs.doc_id.isin(query_ids)), 7),
        create_local_df(
            spark, expected, "query_id long, rank int, doc_id long, score double"
        ),
    )


def test_block_max_prunes_most_documents_and_score_floor_prunes_more():
    rng = random.Random(4)
    texts = [random_text(rng, rng.randint(5, 200)) for _ in range(2000)]
    batch = pa.record_batch({"doc_id": range(2000), "text": texts, "shard": [0] * 2000})
    (shard,) = invert(iter([batch]))
    arrays = {name: shard[name].values.to_numpy() for name in shard.column_names[1:]}
    query_terms = np.unique(
        np.repeat(arrays["terms"], arrays["list_sizes"])[arrays["docs"] == 500]
    )
    weights = np.log(
        2001 / arrays["list_sizes"][np.searchsorted(arrays["terms"], query_terms)]
    )

    def search(k: int, floor_score: float) -> tuple[list, list, int]:
        posting_lists = PostingLists(**arrays, k1=1.2, b=0.75, mean_length=100, k=k)
        ids, scores = posting_lists.top_k(query_terms, weights, floor_score)
        return list(ids), list(scores), posting_lists.n_scored

    all_ids, all_scores, n_scored_all = search(2000, 0)
    ids, scores, n_scored_top_k = search(5, 0)
    assert (ids, scores) == (all_ids[:5], all_scores[:5])
    ids_with_floor, _, n_scored_with_floor = search(5, scores[0])
    assert ids_with_floor == ids[:1]
    assert n_scored_with_floor < n_scored_top_k < n_scored_all / 4


def test_vector_index_round_trip_preserves_projection(spark, tmp_path):
    df = embeddings(spark, enumerate(np.random.default_rng(5).normal(size=(300, 8))))
    index = ProjectionIndex.build(
        df, Projection(n_directions=4, shard_components=900, seed=7)
    )
    index.save(str(tmp_path))
    loaded = ProjectionIndex.load(spark, str(tmp_path))
    assert (loaded.n_shards, loaded.settings) == (3, index.settings)
    assert sorted(loaded.search(df, 3).collect()) == sorted(
        index.search(df, 3).collect()
    )


def test_text_index_overwrite_is_atomic(spark, tmp_path):
    texts = {1: "ka lo", 2: "lo lo mi", 3: "ne"}
    path = str(tmp_path)
    docs = documents(spark, texts.items())
    empty_index = Bm25Index.build(documents(spark, []))
    with pytest.raises(FileNotFoundError):
        Bm25Index.load(spark, path)
    Bm25Index.build(docs).save(path)
    with stopping_at_record("_schema.json"):
        empty_index.save(path)
    hits = Bm25Index.load(spark, path).search(docs.filter("doc_id = 1"), 3).collect()
    assert np.array(sorted(hits)) == pytest.approx(
        np.array(reference_bm25(texts, 1, 3))
    )
    empty_index.save(path)
    assert Bm25Index.load(spark, path).shards.isEmpty()


def test_empty_input_returns_no_hits(spark):
    empty_docs = documents(spark, [])
    empty_vectors = embeddings(spark, [])
    assert Bm25Index.build(empty_docs).search(empty_docs, 3).collect() == []
    assert ProjectionIndex.build(empty_vectors).search(empty_vectors, 3).collect() == []


def test_text_query_matches_reference_sql(spark, small_dir):
    expected = run_sql(queries.BEST_MATCHING_DOCUMENTS_SQL, small_dir)
    assert_same_rows(queries.best_matching_documents(spark, small_dir), expected)


def test_frequent_term_postings_are_not_read_per_query():
    rng = np.random.default_rng(6)
    term_doc_matrix = (
        rng.random((40, 1000)) < np.repeat([0.5, 0.11, 0.01], [5, 30, 5])[:, None]
    )
    list_sizes = term_doc_matrix.sum(axis=1)
    doc_lengths = term_doc_matrix.sum(axis=0)
    postings = (
        np.arange(40),
        list_sizes,
        term_doc_matrix.nonzero()[1],
        np.ones(term_doc_matrix.sum()),
    )
    posting_lists = PostingLists(
        np.arange(1000), doc_lengths, *postings, k1=1.2, b=0.75, mean_length=6, k=3
    )
    weights = rng.random((300, 40))
    query_data = {
        "terms": [np.arange(40)] * 300,
        "weights": list(weights),
        "floor_score": [0.0] * 300,
    }
    _, ids, scores = posting_lists.search(pa.record_batch(query_data))

    exact_scores = weights @ (
        term_doc_matrix * 2.2 / (1 + 1.2 * (0.25 + 0.75 * doc_lengths / 6))
    )
    assert list(ids) == list(np.argsort(-exact_scores, kind="stable")[:, :3].ravel())
    assert scores == pytest.approx(-np.sort(-exact_scores)[:, :3].ravel(), abs=1e-8)
    assert posting_lists.n_read == 300 * list_sizes[35:].sum()
