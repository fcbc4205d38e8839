"""Score texts for toxicity with a subword classifier trained on labelled documents.

A few words can make a long text toxic, so a classifier with an embedding for every n-gram would
overfit to the rest of each training text. To avoid this, Spark first computes each n-gram's
document frequency in toxic and clean texts. Only n-grams overrepresented in toxic texts get an
embedding, each with a learning rate scaled according to its log-likelihood ratio (LLR).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    desc,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from swipesift.llm.batches import (
    Words,
    to_list_array,
    sizes_to_offsets,
    slice_text_batches,
)
from swipesift.llm.documents import deduplicate_by_id, texts, text_or_empty
from swipesift.llm.subwords import (
    TrainingBatch,
    NgramVocabulary,
    SubwordClassifier,
    count_per_text,
    hash_char_ngrams,
)
from swipesift.operators.lookup import Lookup, join_unsalted
from swipesift.sources.files import read_json, write_record
from swipesift.sources.scratch import materialize, short_lived_scratch

# Each character starts five n-grams, so use smaller text slices than in other modules.
_SLICE_BYTES = 512 * 1024
# About one n-gram in a billion reaches this LLR by chance. The learning rate drops sharply below it.
_LLR_THRESHOLD = 20
_LEARNING_RATE_STEEPNESS = 4
# Accumulate gradients over batches of this size to keep intermediate arrays small.
_TEXTS_PER_BATCH = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters for the toxicity classifier.

    Up to ``max_rows_per_class`` documents are sampled from each class by a hash of their id. The
    vocabulary is capped at the ``max_grams`` most informative n-grams, regardless of sample size.
    The driver collects one entry per distinct in-vocabulary n-gram in each text.
    """

    max_rows_per_class: int = 10_000
    max_grams: int = 20_000
    n_dimensions: int = 16
    n_steps: int = 300
    learning_rate: float = 2.0
    seed: int = 0


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample documents from each class and return their distinct texts with a ``toxic`` label."""
    valid_labels = (
        labels.select(col("doc_id").cast("long"), col("toxic").cast("int"))
        .filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    matched_df = materialize(
        valid_labels.join(texts(docs).select("doc_id").distinct(), "doc_id")
    )
    id_hash = xxhash64(lit(config.seed), "doc_id")
    clean_df, toxic_df = (
        matched_df.filter(col("toxic") == label)
        .orderBy(id_hash)
        .limit(config.max_rows_per_class)
        for label in (0, 1)
    )
    sample_df = join_unsalted(
        texts(docs), Lookup.compute(clean_df.union(toxic_df), "doc_id"), "inner"
    )
    deduped_df = deduplicate_by_id(
        sample_df.select("doc_id", struct("text", "toxic").alias("labelled"))
    )
    return (
        deduped_df.select("labelled.*")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        words = Words.between_spaces(batch["text"])
        hashes, word_ids = hash_char_ngrams(words.vocabulary)
        encoded = pa.array(hashes).dictionary_encode()
        text_ids, ngram_ids, _ = count_per_text(
            words, encoded.indices.to_numpy(), word_ids
        )
        n_texts = np.bincount(ngram_ids)
        is_toxic = batch["toxic"].to_numpy()[text_ids] == 1
        n_toxic = np.bincount(ngram_ids[is_toxic], minlength=len(n_texts))
        yield pa.record_batch(
            {"gram": encoded.dictionary, "n_texts": n_texts, "n_toxic": n_toxic}
        )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of an n-gram's toxic rate against the overall base rate."""

    def llr_term(count: Column, rate: float) -> Column:
        return when(count > 0, count * log(count / (col("n_texts") * rate))).otherwise(
            0
        )

    n_toxic = col("n_toxic")
    return llr_term(n_toxic, base_rate) + llr_term(
        col("n_texts") - n_toxic, 1 - base_rate
    )


def _select_informative_ngrams(
    sample_df: DataFrame, config: TrainingConfig
) -> tuple[NgramVocabulary, np.ndarray]:
    """Return the vocabulary of selected n-grams and the learning rate multiplier for each."""
    base_rate = sample_df.agg(avg("toxic")).first()[0] or 0.0
    candidates_df = (
        sample_df.mapInArrow(_count_ngrams, "gram long, n_texts long, n_toxic long")
        .groupBy("gram")
        .agg(F.sum("n_texts").alias("n_texts"), F.sum("n_toxic").alias("n_toxic"))
        .filter(col("n_toxic") > col("n_texts") * base_rate)
        .withColumn("evidence", _log_likelihood_ratio(base_rate))
    )
    top_ngrams = (
        candidates_df.orderBy(desc("evidence"), "gram")
        .limit(config.max_grams)
        .toArrow()
    )
    ngrams = top_ngrams.sort_by("gram")
    lr_scales = (
        np.minimum(ngrams["evidence"].to_numpy(), _LLR_THRESHOLD)
        ** _LEARNING_RATE_STEEPNESS
    )
    return NgramVocabulary(ngrams["gram"].to_numpy()), lr_scales / lr_scales.max(
        initial=1e-9
    )


def _collect_examples(
    sample_df: DataFrame, vocabulary: NgramVocabulary
) -> list[TrainingBatch]:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            bags = vocabulary.bags(batch["text"])
            offsets = sizes_to_offsets(np.bincount(bags.texts, minlength=len(batch)))
            yield (
                batch.drop_columns("text")
                .append_column(
                    "grams", to_list_array(offsets, bags.grams.astype(dtype))
                )
                .append_column(
                    "shares", to_list_array(offsets, bags.shares.astype(np.float32))
                )
            )

    def to_training_batch(chunk: pa.Table) -> TrainingBatch:
        ngram_ids, freqs = (
            pc.list_flatten(chunk[name]).to_numpy() for name in ("grams", "shares")
        )
        sizes = pc.list_value_length(chunk["grams"]).to_numpy()
        return TrainingBatch(sizes, ngram_ids, freqs, chunk["toxic"].to_numpy())

    dtype, sql_type = (
        (np.int16, "short") if len(vocabulary.hashes) <= 2**15 else (np.int32, "int")
    )
    schema = f"toxic int, grams array<{sql_type}>, shares array<float>"
    # Use a deterministic row order so that training is reproducible on any cluster.
    features = (
        sample_df.orderBy(xxhash64("text"))
        .mapInArrow(extract_features, schema)
        .toArrow()
    )
    batch_starts = range(0, len(features), _TEXTS_PER_BATCH)
    return [
        to_training_batch(features.slice(start, _TEXTS_PER_BATCH))
        for start in batch_starts
    ]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SubwordClassifier:
    """Train on the full texts in ``(doc_id, text)`` using the 0/1 labels in ``(doc_id, toxic)``.

    Other label values, null ids and labels with no matching document are ignored. Duplicate texts
    count once, as toxic if their labels conflict. For duplicate ids, the greatest text is kept.
    Unless both classes are present, every text gets the same score (0.5 if there are no examples).
    """
    with short_lived_scratch(docs.sparkSession):
        sample_df = materialize(_sample_training_texts(docs, labels, config))
        vocabulary, lr_scales = _select_informative_ngrams(sample_df, config)
        batches = _collect_examples(sample_df, vocabulary)
    return SubwordClassifier.train(
        vocabulary,
        lr_scales,
        batches,
        config.n_dimensions,
        config.n_steps,
        config.learning_rate,
        config.seed,
    )


def save_toxicity_model(
    spark: SparkSession, model: SubwordClassifier, path: str
) -> None:
    """Save the model to a single new JSON file."""
    arrays = model.vocabulary.hashes, model.embeddings, model.weights, model.bias
    write_record(spark, path, [array.tolist() for array in arrays])


def load_toxicity_model(spark: SparkSession, path: str) -> SubwordClassifier:
    hashes, embeddings, weights, bias = read_json(spark, path)
    vocabulary = NgramVocabulary(np.array(hashes, np.int64))
    embedding_matrix = np.reshape(embeddings, (len(hashes), len(weights)))
    return SubwordClassifier(
        vocabulary, embedding_matrix, np.array(weights), np.array(bias)
    )


def score_toxicity(model: SubwordClassifier, text_col: str = "text") -> Column:
    """Return the probability that the text in ``text_col`` is toxic.

    The score depends only on the full, untruncated text, so identical texts get identical scores.
    Null is treated as an empty string, which scores like any text with no in-vocabulary n-grams.
    """

    @arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        batches = slice_text_batches(
            [pa.record_batch({"text": column})], 2 * _SLICE_BYTES
        )
        scores = [model.probabilities(batch["text"]) for batch in batches]
        return pa.array(np.concatenate([np.empty(0), *scores]))

    return score(text_or_empty(text_col))
