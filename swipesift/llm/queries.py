"""Predefined queries over a data directory, each applying one operator to a whole table.

The directory contains ``documents``, ``labels``, ``pages`` and ``embeddings``, each stored as
``<name>.parquet``. Tokenizer files are loaded from ``TOKENIZER_DIR``. Where a query can be
expressed in SQL, the adjacent ``*_SQL`` constant gives the DuckDB equivalent.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from swipesift.llm.bm25 import Bm25Index
from swipesift.llm.documents import texts
from swipesift.llm.fuzzy_lines import drop_repeated_lines
from swipesift.llm.identifiers import DETECTORS
from swipesift.llm.main_text import extract_main_text
from swipesift.llm.minhash import MinHash, find_near_duplicate_groups
from swipesift.llm.mixing import Mixture, mix_sources
from swipesift.llm.projection_search import ProjectionIndex
from swipesift.llm.subwords import SubwordClassifier
from swipesift.llm.token_files import Packing, TokenStore
from swipesift.llm.tokenizer import WordTokenizer
from swipesift.llm.toxicity import fit_toxicity, score_toxicity
from swipesift.llm.word_table import decode_ids, encode_texts
from swipesift.sources.scratch import new_scratch_dir

TOXICITY_THRESHOLD = 0.7
# Upsample curated sources and lower-resource languages.
DEFAULT_MIXTURE = Mixture(
    domains={"books": ("src1", "src2", "src3", "src4"), "science": ("src5", "src6")},
    weights={
        "domain": {"web": 0.6, "books": 0.25, "science": 0.15},
        "lang": {"en": 3, "de": 1, "fr": 1, "es": 1},
        "source": {"src0": 3},
    },
    corpus_share=1.0,
    max_epochs=2,
)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_default_tokenizer() -> WordTokenizer:
    return WordTokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_default_toxicity_model(spark: SparkSession, data_dir: str) -> SubwordClassifier:
    """Fit the toxicity model on two thirds of the labels, holding out the rest for evaluation."""
    train_labels = read(spark, data_dir, "labels").filter(~_is_holdout())
    return fit_toxicity(read(spark, data_dir, "documents"), train_labels)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for every twentieth vector."""
    vectors = read(spark, data_dir, "embeddings")
    return ProjectionIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), k=20
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of lines in an earlier document."""
    return drop_repeated_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches, using the full text of every fiftieth document as a query."""
    docs = read(spark, data_dir, "documents")
    return Bm25Index.build(docs).search(docs.filter("doc_id % 50 = 0"), k=10)


BEST_MATCHING_DOCUMENTS_SQL = r"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(lower(max(coalesce(text, ''))), '[\pL\pM\pN]+') AS terms
    FROM documents WHERE doc_id IS NOT NULL GROUP BY doc_id
), corpus AS (SELECT count(*) AS n_docs, avg(len(terms)) AS mean_length FROM docs),
postings AS (
    SELECT doc_id, length, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS n
    FROM (SELECT doc_id, len(terms) AS length, unnest(terms) AS term FROM docs)
    GROUP BY doc_id, length, term
), impacts AS (
    SELECT doc_id, term, ln(1 + (n_docs - n + 0.5) / (n + 0.5))
        * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * length / mean_length)) AS impact
    FROM postings, corpus
), scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, sum(ceil(d.impact * 2 ** 36)) / 2 ** 36 AS score
    FROM impacts q JOIN impacts d USING (term) WHERE q.doc_id % 50 = 0 GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component at a Jaccard threshold of 0.85."""
    return find_near_duplicate_groups(
        read(spark, data_dir, "documents"), MinHash(similarity=0.85)
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2)) IF len(w) > 0
    ]) AS shingles
    FROM words
), held AS (SELECT doc_id, len(shingles) AS n, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM held a JOIN held b USING (shingle)
    GROUP BY one, other, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY 1) USING (doc_id)
"""


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back their offsets, lengths and checksums."""
    docs = read(spark, data_dir, "documents")
    output_dir = new_scratch_dir(spark, "tokens")
    store = TokenStore.write(
        docs, output_dir, load_default_tokenizer(), Packing(end_id=1)
    )
    return store.documents(spark, as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer = load_default_tokenizer()
    encoded = encode_texts(read(spark, data_dir, "documents"), tokenizer)
    return decode_ids(encoded, tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = score_toxicity(fit_default_toxicity_model(spark, data_dir)).alias("score")
    docs = texts(read(spark, data_dir, "documents"))
    scored = docs.select("doc_id", _is_holdout().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page and add its character count."""
    extracted = extract_main_text(read(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the corpus with ``DEFAULT_MIXTURE``, returning one row per document and epoch."""
    mixed = mix_sources(read(spark, data_dir, "documents"), DEFAULT_MIXTURE)
    return mixed.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")
