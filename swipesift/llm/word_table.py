"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via token joins.

Spark splits the texts, each distinct word is tokenized once, and the token ids are joined back by
word position. Frequent words are broadcast, which resolves most positions map-side and removes the
hot keys from the shuffle join that handles the rare words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    get,
    lit,
    log2,
    posexplode,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from swipesift.functions.numbers import null_to_zero
from swipesift.llm.batches import (
    Words,
    to_list_array,
    sizes_to_offsets,
    lookup_indices,
    slice_text_batches,
    regroup_exploded,
)
from swipesift.llm.documents import DOCUMENT_KEY, select_keyed_texts, texts
from swipesift.llm.tokenizer import WordTokenizer, broadcast_with_cloudpickle
from swipesift.operators.lookup import Lookup, join_unsalted, total_bytes
from swipesift.session import broadcast_limit
from swipesift.sources.scratch import materialize, short_lived_scratch
from swipesift.sources.tables import create_local_df

# Decode this many ids per row, since sending a row out of the JVM costs far more than a join.
_IDS_PER_ROW = 16
_NO_ID = -1
_SIGNED_TYPES = {1: "tinyint", 2: "smallint", 4: "int"}


def _words() -> Column:
    """Split the text on ASCII whitespace. Consecutive whitespace produces empty strings."""
    # Splitting on a single literal character is several times faster than on a regex.
    return split(regexp_replace("text", r"[\x09-\x0D]", " "), " ")


def _get_compact_id_type(tokenizer: WordTokenizer) -> str:
    """Return the narrowest array type for shuffling ids. Spark only has signed integer types."""
    return f"array<{_SIGNED_TYPES[tokenizer.id_type.itemsize]}>"


def build_word_table(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Return each distinct ``word`` with its ``count`` and ``ids`` (to be read as unsigned)."""
    tokenizer_bc = broadcast_with_cloudpickle(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = tokenizer_bc.value.encode_words(batch["word"])
            signed_ids = ids.values.to_numpy().view(f"i{ids.values.type.byte_width}")
            yield batch.append_column("ids", to_list_array(ids.offsets, signed_ids))

    words_df = texts(docs).select(explode(_words()).alias("word")).filter("word != ''")
    counts_df = words_df.groupBy("word").count()
    return counts_df.mapInArrow(
        encode, f"word string, count long, ids {_get_compact_id_type(tokenizer)}"
    )


def _get_min_broadcast_count(words_df: DataFrame) -> int:
    """Return the count threshold at or above which all words fit within the broadcast limit."""
    bucket = floor(4 * log2("count")).alias("rank")
    sizes_df = words_df.groupBy(bucket).agg(
        F.max("count"), total_bytes(words_df.drop("count"))
    )
    remaining_bytes = broadcast_limit(words_df.sparkSession)
    for _, max_count, n_bytes in sorted(sizes_df.collect(), reverse=True):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            return max_count + 1
    return 0


def _join_frequent(docs: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Broadcast-join frequent words within each document row, so no regrouping is needed.

    Each output row has the matched token ids (``known``), the unmatched words (``rare``), and the
    offsets in ``known`` at which to insert those words' ids (``gaps``).
    """
    columns = [column.combine_chunks() for column in frequent_df.toArrow().columns]
    lookup_bc = docs.sparkSession.sparkContext.broadcast(columns)

    def join_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, ids = lookup_bc.value
        for batch in slice_text_batches(batches):
            words = Words.between_spaces(batch["text"])
            idx = lookup_indices(words.vocabulary, frequent_words)[words.codes]
            matched_ids = ids.take(pa.array(idx, mask=idx < 0))
            missing = np.flatnonzero(idx < 0)
            offsets = matched_ids.offsets.to_numpy()
            rare_offsets = np.searchsorted(missing, words.offsets)
            gaps = offsets[missing] - np.repeat(
                offsets[words.offsets[:-1]], np.diff(rare_offsets)
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in DOCUMENT_KEY},
                    "known": to_list_array(offsets[words.offsets], matched_ids.values),
                    "rare": to_list_array(
                        rare_offsets, words.vocabulary.take(words.codes[missing])
                    ),
                    "gaps": to_list_array(rare_offsets, gaps),
                }
            )

    fields = (
        f"known {dict(frequent_df.dtypes)['ids']}, rare array<string>, gaps array<int>"
    )
    return select_keyed_texts(docs).mapInArrow(
        join_batches, f"doc_id long, text_hash long, {fields}"
    )


def _join_rare(partial_df: DataFrame, rare_df: DataFrame) -> DataFrame:
    """Shuffle-join rare words and collect their ids per document as ``fillings``, by position."""
    exploded_df = partial_df.select(
        *DOCUMENT_KEY, posexplode("rare").alias("position", "word")
    )
    joined_df = materialize(exploded_df.join(rare_df, "word").drop("word"))
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    return joined_df.groupBy(*DOCUMENT_KEY).agg(ordered_ids.alias("fillings"))


def _merge_rare_word_ids(tokenizer: WordTokenizer) -> Column:
    def to_unsigned(signed_id: Column) -> Column:
        return signed_id.cast("int").bitwiseAND(
            min(np.iinfo(tokenizer.id_type).max, 2**31 - 1)
        )

    def build_segment(end: Column, gap_idx: Column) -> Column:
        start = null_to_zero(get("gaps", gap_idx - 1))
        starts = array_repeat(start, end - start)
        known_ids = transform(
            starts, lambda offset, i: to_unsigned(col("known")[offset + i])
        )
        rare_ids = transform(get("fillings", gap_idx), to_unsigned)
        return concat(known_ids, coalesce(rare_ids, array()))

    return flatten(transform(array_append("gaps", size("known")), build_segment))


def encode_texts(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row, returning ``doc_id`` and the full text's ``ids``.

    The ids match the tokenizer's output without added special tokens. Null or blank text yields no
    ids. Every input row produces an output row, including null ids, duplicate ids and duplicate rows.
    """
    with short_lived_scratch(docs.sparkSession) as persist:
        words_df = materialize(build_word_table(docs, tokenizer))
        is_frequent = col("count") >= _get_min_broadcast_count(words_df)
        frequent_df, rare_df = (
            words_df.filter(cond).drop("count") for cond in (is_frequent, ~is_frequent)
        )
        partial_df = _join_frequent(docs, frequent_df)
        rare_ids_lookup = Lookup.measure(
            persist(_join_rare(partial_df, rare_df)), *DOCUMENT_KEY
        )
    joined_df = join_unsalted(partial_df.drop("rare"), rare_ids_lookup)
    return joined_df.select("doc_id", _merge_rare_word_ids(tokenizer).alias("ids"))


def _regroup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, offsets in regroup_exploded(batches):
        ids = batch["ids"].flatten().to_numpy()
        chunks = batch["text"]
        has_id = ids != _NO_ID
        non_empty = pc.binary_length(chunks).to_numpy() > 0
        doc_chunks = to_list_array(
            sizes_to_offsets(non_empty)[offsets], chunks.filter(non_empty)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(offsets[:-1]),
                "ids": to_list_array(
                    sizes_to_offsets(has_id)[offsets * _IDS_PER_ROW], ids[has_id]
                ),
                "text": pc.binary_join(doc_chunks, pa.scalar(" ", chunks.type)),
            }
        )


def decode_ids(encoded_df: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """Decode each ``(doc_id, ids)`` row, adding a ``text`` column of space-separated tokens.

    This matches ``tokenizers`` when no decoder is configured; tokenizers with one are rejected.
    Special tokens are kept, null and unknown ids produce no text, and a null array is treated as
    empty. Rows are decoded independently, regardless of ``doc_id``, and without a shuffle.
    """
    if tokenizer.loaded.decoder is not None:
        raise ValueError(
            "a join with its pieces cannot replace this tokenizer's decoder"
        )
    vocab_df = create_local_df(
        encoded_df.sparkSession, tokenizer.pieces(), "id int, piece string"
    )
    lookup_df = broadcast(materialize(vocab_df.coalesce(1)))
    all_ids = coalesce("ids", array()).cast("array<int>").alias("whole")
    chunk_starts = explode(sequence(lit(0), size("whole"), lit(_IDS_PER_ROW)))
    id_cols, token_cols = (
        [f"{name}_{i}" for i in range(_IDS_PER_ROW)] for name in ("id", "piece")
    )
    chunks_df = (
        encoded_df.select(col("doc_id").cast("long"), all_ids)
        .withColumn("position", chunk_starts)
        .selectExpr(
            "doc_id",
            "position",
            *(
                f"coalesce(get(whole, position + {i}), {_NO_ID}) AS {c}"
                for i, c in enumerate(id_cols)
            ),
        )
    )
    for id_col, token_col in zip(id_cols, token_cols, strict=True):
        chunks_df = chunks_df.join(lookup_df.toDF(id_col, token_col), id_col, "left")
    text = concat_ws(" ", *token_cols).alias("text")
    decoded_df = chunks_df.select(
        "doc_id", "position", array(*id_cols).alias("ids"), text
    )
    return decoded_df.mapInArrow(_regroup, "doc_id long, ids array<int>, text string")
