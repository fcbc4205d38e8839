"""Apply a trained BPE tokenizer word by word to avoid re-encoding repeated words."""

import os
import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from swipesift.llm.batches import Words, lookup_indices

_WORDS_PER_CALL = 2_000
_WHITESPACE_PROBE = " one  two\tthree\n"
_MEMO_BYTES = 48 * 1024 * 1024


@dataclass(frozen=True)
class WordTokenizer:
    """A ``tokenizers`` definition that discards whitespace. It is serialized to tasks as JSON."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> "WordTokenizer":
        """Load a tokenizer file, ignoring its truncation and padding settings."""
        with open(path, encoding="utf-8") as file:
            tokenizer = cls(file.read())
        probe_ids = tokenizer.encode_words(
            pa.array(_WHITESPACE_PROBE.split())
        ).values.to_pylist()
        if (
            probe_ids
            != tokenizer.loaded.encode(_WHITESPACE_PROBE, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )
        return tokenizer

    def __getstate__(self) -> dict[str, str]:
        return {"definition": self.definition}

    @cached_property
    def loaded(self) -> Tokenizer:
        # Default to a single thread, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def id_type(self) -> np.dtype:
        """The smallest unsigned dtype that can hold every token id."""
        return np.min_scalar_type(max(self.loaded.get_vocab().values()))

    def pieces(self) -> Iterator[tuple[int, str]]:
        """Iterate over all ``(token_id, token)`` pairs, including special tokens."""
        return (
            (token_id, token) for token, token_id in self.loaded.get_vocab().items()
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.from_numpy_dtype(self.id_type))
        chunks = [pa.array([], list_type)]
        for offset in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words.slice(offset, _WORDS_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self.loaded.encode_batch_fast(batch, add_special_tokens=False)
            chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
        return pa.concat_arrays(chunks)


class TextEncoder:
    """Encodes full texts using a size-limited cache of token ids per word."""

    def __init__(self, tokenizer: WordTokenizer) -> None:
        self.tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = tokenizer.encode_words(self._words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            # Evict the newer half of the cache, since frequent words tend to appear early.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        words = Words.between_spaces(texts.cast(pa.string()))
        cache_indices = lookup_indices(words.vocabulary, self._words)
        uncached_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words, self._ids = (
            pa.concat_arrays([self._words, uncached_words]),
            pa.concat_arrays([self._ids, self.tokenizer.encode_words(uncached_words)]),
        )
        return words.spell_out(self._ids.take(cache_indices))


@dataclass(frozen=True)
class _CloudpickleWrapper:
    value: object

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_with_cloudpickle(
    spark: SparkSession, value: WordTokenizer | TextEncoder
) -> Broadcast:
    """Broadcast a value that each worker deserializes once and reuses across tasks.

    Unlike task closures, plain broadcasts do not ship class definitions, so this uses cloudpickle.
    """
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))
