"""A classifier over bags of character n-grams (Joulin et al., 2017; Bojanowski et al., 2017).

A text is represented by the mean embedding of its words' n-grams, which a linear softmax layer maps
to two class probabilities. This is robust to misspellings, since a misspelt word shares most of its
n-grams with the correct spelling.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from swipesift.llm.batches import Words, to_list_array, sizes_to_offsets

SHORTEST_GRAM, LONGEST_GRAM = 3, 7
# 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PREFILTER_BITS = 22
# Default Adam decay rates (Kingma and Ba, 2015).
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999
_TRAINING_THREADS = 4


def hash_char_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of the lowercased, space-padded words and each hash's word index."""
    lowered = pc.utf8_lower(words)
    padded = "".join(
        pc.binary_join_element_wise(" ", lowered.cast(pa.string()), " ", "").tolist()
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(lowered).to_numpy() + 2
    word_ids = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    hashes = np.zeros(len(code_points), np.uint64)
    results = []
    for size in range(1, LONGEST_GRAM + 1):
        last_code_points = code_points[size - 1 :]
        hashes = (hashes[: len(last_code_points)] + last_code_points) * _HASH_MULTIPLIER
        if size >= SHORTEST_GRAM:
            same_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
            results.append(
                (hashes[same_word].view(np.int64), word_ids[size - 1 :][same_word])
            )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def count_per_text(
    words: Words, item_ids: np.ndarray, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count item occurrences per text and return arrays of text indices, item ids and counts.

    ``word_ids`` holds the vocabulary index of the word that each item belongs to.
    """
    sizes = np.bincount(word_ids, minlength=len(words.vocabulary))
    items_by_word = item_ids[np.argsort(word_ids, kind="stable")]
    text_items = words.spell_out(to_list_array(sizes_to_offsets(sizes), items_by_word))
    text_ids = np.repeat(
        np.arange(len(text_items)), np.diff(text_items.offsets.to_numpy())
    )
    pairs, counts = np.unique(
        text_ids << 32 | text_items.values.to_numpy(), return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


@dataclass(frozen=True)
class NgramBags:
    """Sparse matrix of in-vocabulary n-gram counts per text, divided by its total n-gram count."""

    texts: np.ndarray
    grams: np.ndarray
    shares: np.ndarray
    n_texts: int

    def average(self, ngram_values: np.ndarray) -> np.ndarray:
        weighted = (self.shares * column[self.grams] for column in ngram_values.T)
        return np.column_stack(
            [np.bincount(self.texts, col, self.n_texts) for col in weighted]
        )


@dataclass(frozen=True)
class NgramVocabulary:
    """Sorted hashes of the n-grams with an embedding. All other n-grams map to the zero vector."""

    hashes: np.ndarray

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> (64 - _PREFILTER_BITS)] = True
        return prefilter

    def bags(self, texts: pa.Array) -> NgramBags:
        words = Words.between_spaces(texts)
        hashes, word_ids = hash_char_ngrams(words.vocabulary)
        ngrams_per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
        ngrams_per_text = np.bincount(
            words.text_nos, ngrams_per_word[words.codes], len(texts)
        )
        candidates = np.flatnonzero(self._sieve[hashes >> (64 - _PREFILTER_BITS)])
        indices = np.searchsorted(self.hashes, hashes[candidates]).clip(
            max=len(self.hashes) - 1
        )
        known = self.hashes[indices] == hashes[candidates]
        text_ids, ngram_ids, counts = count_per_text(
            words, indices[known], word_ids[candidates[known]]
        )
        return NgramBags(
            text_ids, ngram_ids, counts / ngrams_per_text[text_ids], len(texts)
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class TrainingBatch:
    """Concatenated n-gram bags of labelled texts, where text ``i`` has ``sizes[i]`` entries."""

    sizes: np.ndarray
    grams: np.ndarray
    shares: np.ndarray
    labels: np.ndarray

    def errors(
        self, log_odds: np.ndarray, bias: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return the class 1 probability errors backpropagated to each n-gram, and their sum."""
        ngram_ids = self.grams.astype(np.intp)
        non_empty = self.sizes > 0
        logits = np.zeros((len(self.labels), 2))
        starts = sizes_to_offsets(self.sizes)[:-1][non_empty]
        logits[non_empty, 1] = np.add.reduceat(
            log_odds.take(ngram_ids) * self.shares, starts
        )
        errors = _softmax(logits + bias)[:, 1] - self.labels
        weighted_errors = np.repeat(errors, self.sizes) * self.shares
        return np.bincount(ngram_ids, weighted_errors, len(log_odds)), errors.sum()


def _logit_gradients(
    batches: list[TrainingBatch], logits: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the cross-entropy gradients with respect to the n-gram logits and the bias.

    The gradients of the two classes differ only in sign, so only one is computed.
    """
    log_odds = logits[:, 1] - logits[:, 0]
    ngram_grad = np.zeros(len(logits))
    bias_grad = 0.0
    with ThreadPoolExecutor(_TRAINING_THREADS) as pool:
        for ngram_errors, error in pool.map(
            lambda batch: batch.errors(log_odds, bias), batches
        ):
            ngram_grad += ngram_errors
            bias_grad += error
    return np.column_stack([-ngram_grad, ngram_grad]), np.array([-bias_grad, bias_grad])


@dataclass(frozen=True)
class SubwordClassifier:
    """Softmax classifier over mean-pooled n-gram embeddings."""

    vocabulary: NgramVocabulary
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        # The layer is linear, so applying it first is equivalent and leaves far less to average.
        logits = self.vocabulary.bags(texts).average(self.embeddings @ self.weights)
        return _softmax(logits + self.bias)[:, 1]

    @classmethod
    def train(
        cls,
        vocabulary: NgramVocabulary,
        lr_scales: np.ndarray,
        batches: list[TrainingBatch],
        n_dimensions: int,
        n_steps: int,
        learning_rate: float,
        seed: int,
    ) -> "SubwordClassifier":
        """Jointly fit the embeddings and softmax layer with full-batch Adam on cross-entropy loss.

        ``lr_scales`` holds the learning rate multiplier for each n-gram's embedding.
        """
        embeddings = np.zeros((len(lr_scales), n_dimensions))
        weights = np.random.default_rng(seed).normal(size=(n_dimensions, 2))
        bias = np.log(
            sum((np.bincount(b.labels, minlength=2) for b in batches), np.ones(2))
        )
        parameters = (embeddings, lr_scales[:, None]), (weights, 1), (bias, 1)
        moments = [np.zeros((2, *param.shape)) for param, _ in parameters]
        for step in range(1, n_steps + 1):
            logit_grad, bias_grad = _logit_gradients(
                batches, embeddings @ weights, bias
            )
            gradients = logit_grad @ weights.T, embeddings.T @ logit_grad, bias_grad
            for (param, lr_scale), (exp_avg, exp_avg_sq), gradient in zip(
                parameters, moments, gradients, strict=True
            ):
                exp_avg += (1 - _MEAN_DECAY) * (gradient - exp_avg)
                exp_avg_sq += (1 - _SQUARE_DECAY) * (gradient**2 - exp_avg_sq)
                denominator = np.sqrt(exp_avg_sq / (1 - _SQUARE_DECAY**step)) + 1e-12
                param -= (
                    learning_rate
                    * lr_scale
                    * exp_avg
                    / (1 - _MEAN_DECAY**step)
                    / denominator
                )
        return cls(vocabulary, embeddings, weights, bias)
