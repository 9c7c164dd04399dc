"""A bag-of-subwords text classifier (Joulin et al., 2017; Bojanowski et al., 2017).

Each word and its character n-grams are hashed to rows of an embedding table. A text is represented
by the mean of these embeddings, which a linear softmax layer maps to the classes. An unseen
misspelling shares most n-grams with the correct word, so it gets a similar vector.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coachlake.llm.arrays import splitmix64

_NGRAM_LENGTHS = range(3, 6)
_OUTER_PUNCTUATION = r"^[^\pL\pN]+|[^\pL\pN\pM]+$"
_HASH_MULTIPLIER = np.uint64(0x100000001B3)
# Pad every bag with this many zero vectors so that very short texts do not become outliers.
_PADDING = 500
# Embeddings, weights and biases. Embeddings need a high rate, as each row adds little to a mean.
_LEARNING_RATES = (5.0, 0.03, 0.15)


class SubwordBags:
    """Subword features as two sparse mappings: texts to distinct words, and words to buckets."""

    def __init__(self, texts: pa.Array, buckets: int):
        token_lists = pc.utf8_split_whitespace(pc.utf8_lower(texts))
        tokens = token_lists.flatten().dictionary_encode()
        stripped = pc.replace_substring_regex(tokens.dictionary, _OUTER_PUNCTUATION, "")
        words = stripped.dictionary_encode()
        self._texts = len(texts)
        self._words = len(words.dictionary)
        self._token_text = pc.list_parent_indices(token_lists).to_numpy()
        self._token_word = words.indices.take(tokens.indices).to_numpy().astype(np.intp)
        self._subword_word, self._subword_row = _hash_subwords(
            words.dictionary.to_pylist(), buckets
        )
        self._sizes = self._sums(np.ones(buckets)) + _PADDING
        self._buckets = buckets

    def averages(self, bucket_values: np.ndarray) -> np.ndarray:
        """Mean-pool per-bucket values over the subwords of each text."""
        return self._sums(bucket_values) / self._sizes

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Scatter per-text values back to the buckets (the transpose of `averages`)."""
        token_weights = (text_values / self._sizes)[self._token_text]
        word_sums = np.bincount(self._token_word, token_weights, self._words)
        return np.bincount(
            self._subword_row, word_sums[self._subword_word], self._buckets
        )

    def _sums(self, bucket_values: np.ndarray) -> np.ndarray:
        word_sums = np.bincount(
            self._subword_word, bucket_values[self._subword_row], self._words
        )
        return np.bincount(self._token_text, word_sums[self._token_word], self._texts)


def _hash_subwords(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each whole word and each n-gram of `<word>`."""
    delimited = "".join(f"<{word}>" for word in words)
    codepoints = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.intp, len(words)) + 2
    char_to_word = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths
    positions = (np.arange(len(codepoints)) - starts[char_to_word]).astype(np.uint64)
    word_ids = [np.arange(len(words))]
    hashes = [np.add.reduceat(splitmix64(codepoints | positions << 32), starts)]
    rolling_hash = codepoints
    for n in range(2, _NGRAM_LENGTHS.stop):
        rolling_hash = rolling_hash[:-1] * _HASH_MULTIPLIER + codepoints[n - 1 :]
        if n in _NGRAM_LENGTHS:
            within_word = char_to_word[: len(rolling_hash)] == char_to_word[n - 1 :]
            word_ids.append(char_to_word[n - 1 :][within_word])
            hashes.append(splitmix64(rolling_hash[within_word]))
    return np.concatenate(word_ids), (np.concatenate(hashes) % buckets).view(np.intp)


class SubwordModel(NamedTuple):
    """The embedding table, and the weights and biases of the softmax over labels 0 and 1."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return the probability of label 1 for each text.

        Mean pooling and the output layer are both linear, so the embeddings are projected first.
        With two classes, only the difference between the logits matters.
        """
        bucket_logits = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        return (
            1
            + np.tanh(
                (bags.averages(bucket_logits) + self.biases[1] - self.biases[0]) / 2
            )
        ) / 2


def train(
    texts: pa.Array,
    labels: np.ndarray,
    *,
    buckets: int = 1 << 18,
    dimensions: int = 8,
    epochs: int = 60,
    sparsity: float = 0.004,
    seed: int = 0,
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer with full-batch Adam on cross-entropy loss.

    Class weights are balanced. A label usually depends on a few words out of hundreds, so an
    unregularized model would overfit to the rest. A group lasso penalty of strength `sparsity`
    keeps an embedding at zero unless its gradient exceeds the noise expected at its frequency.
    If either class has no examples, the model is left untrained and predicts 0.5 for every text.
    """
    weights = (
        np.random.default_rng(seed).normal(size=(dimensions, 2)).astype(np.float32)
    )
    model = SubwordModel(
        np.zeros((buckets, dimensions), np.float32), weights, np.zeros(2)
    )
    class_counts = np.bincount(labels, minlength=2)
    if not class_counts.all():
        return model
    bags = SubwordBags(texts, buckets)
    sample_weights = 0.5 / class_counts[labels]
    penalties = sparsity * np.sqrt(
        bags.spread(sample_weights) / class_counts.min(), dtype=np.float32
    )
    optimizers = [
        _RowAdam(params, rate) for params, rate in zip(model, _LEARNING_RATES)
    ]
    class_signs = np.array([-1, 1], np.float32)
    for epoch in range(epochs):
        errors = (model.probabilities(bags) - labels) * sample_weights
        bucket_grads = bags.spread(errors).astype(np.float32)
        weight_diff = model.weights @ class_signs
        gradients = (
            np.outer(bucket_grads, weight_diff),
            np.outer(bucket_grads @ model.embeddings, class_signs),
            errors.sum() * class_signs,
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.descend(gradient, pace=min(1, 2 * (1 - epoch / epochs)))
        optimizers[0].shrink(penalties * np.linalg.norm(weight_diff))
    return model


class _RowAdam:
    """An in-place Adam optimizer (Kingma and Ba, 2015) with one step size per parameter row."""

    _MOMENTUM, _MEMORY = 0.8, 0.9

    def __init__(self, values: np.ndarray, rate: float):
        self._values, self._rate = values, rate
        self._mean = self._square = self._steps = self._step_size = 0

    def descend(self, gradient: np.ndarray, pace: float) -> None:
        self._steps += 1
        squared_norm = np.square(gradient).sum(axis=-1, keepdims=True)
        self._mean += (1 - self._MOMENTUM) * (gradient - self._mean)
        self._square += (1 - self._MEMORY) * (squared_norm - self._square)
        rms = np.sqrt(self._square / (1 - self._MEMORY**self._steps))
        self._step_size = self._rate * pace / (rms + 1e-12)
        self._values -= self._step_size * self._mean / (1 - self._MOMENTUM**self._steps)

    def shrink(self, penalties: np.ndarray) -> None:
        """Soft-threshold each row's norm by its penalty times its last step size."""
        norms = np.linalg.norm(self._values, axis=-1, keepdims=True) + 1e-12
        self._values *= np.maximum(1 - self._step_size * penalties[:, None] / norms, 0)
