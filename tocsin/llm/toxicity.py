"""A bag-of-subwords toxicity classifier.

Each character n-gram of a word has an embedding. A text is represented by the mean of its n-gram embeddings, which a
linear softmax layer classifies; both are trained jointly (Joulin et al., "Bag of Tricks for Efficient Text
Classification"). An unseen misspelling shares most n-grams with the original word, so it gets a similar vector.
The model is fitted on a bounded sample, and scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from tocsin.llm.arrays import GOLDEN_RATIO_64, owners
from tocsin.llm.texts import (
    BLOCK_BYTES,
    to_code_points,
    iter_text_blocks,
    wrap_texts,
    map_text_blocks,
    parts,
)
from tocsin.llm.training import Adam, TrainingExamples, sample_examples, sigmoid

_GRAM_LENGTHS = range(3, 6)
_BUCKET_BITS, _DIMENSIONS = 20, 8

_EPOCHS = 1
_LEAST_STEPS = 150
_TEXTS_PER_STEP = 32
_EMBEDDING_RATE, _OUTPUT_RATE = 3.0, 0.1

# Smoothing pseudocount for each n-gram, spread evenly over the data so that rare n-grams favour neither label.
_PRIOR_COUNT = 16

# Toxic text stays toxic when padded with neutral words, so training scales its length by up to this factor.
_MAX_DILUTION = 4


class SubwordBags:
    """Hashed character n-grams of the lowercased words in a batch of texts, extracted once per distinct word."""

    def __init__(self, texts: pa.Array):
        # Trim first, because Arrow may include whitespace at the very end of its buffer in the last word.
        tokens = pc.utf8_split_whitespace(
            pc.utf8_rtrim_whitespace(pc.utf8_lower(texts))
        )
        words = tokens.flatten().dictionary_encode()
        self._texts = len(texts)
        self._words = len(words.dictionary)
        self._text_of_token = owners(tokens.value_lengths().to_numpy())
        self._word_of_token = words.indices.to_numpy()

        code_points, offsets = to_code_points(wrap_texts(words.dictionary, "<", ">"))
        word_ids = owners(np.diff(offsets))
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        remaining_chars = offsets[word_ids + 1] - np.arange(len(code_points))
        buckets, gram_word_ids = [], []
        for length in range(1, _GRAM_LENGTHS.stop):
            hashes = (
                hashes[:-1] + code_points[length - 1 :].astype(np.uint64)
            ) * GOLDEN_RATIO_64
            if length in _GRAM_LENGTHS:
                valid_starts = np.flatnonzero(remaining_chars >= length)
                buckets.append(
                    (hashes[valid_starts] >> (64 - _BUCKET_BITS)).view(np.int64)
                )
                gram_word_ids.append(word_ids[valid_starts])
        self.buckets = np.concatenate(buckets)
        self._word_of_gram = np.concatenate(gram_word_ids)
        self.sizes = self.sum_per_text(None)

    def sum_per_text(self, gram_values: np.ndarray | None) -> np.ndarray:
        """Sum ``gram_values`` (one per entry of ``buckets``) for each text, or count its n-grams if None."""
        word_values = np.bincount(self._word_of_gram, gram_values, self._words)
        return np.bincount(
            self._text_of_token, word_values[self._word_of_token], self._texts
        )

    def sum_per_gram(self, text_values: np.ndarray) -> np.ndarray:
        """Sum ``text_values`` for each entry of ``buckets``; the transpose of :meth:`sum_per_text`."""
        return np.bincount(
            self._word_of_token, text_values[self._text_of_token], self._words
        )[self._word_of_gram]

    def texts_per_gram(self) -> np.ndarray:
        """Return the document frequency of the source word for each entry of ``buckets``."""
        pairs = pc.unique(
            self._text_of_token * self._words + self._word_of_token
        ).to_numpy()
        return np.bincount(pairs % self._words, minlength=self._words).astype(float)[
            self._word_of_gram
        ]


class ToxicityModel:
    """N-gram embeddings and a softmax output layer. An untrained model scores every text 0.5."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
        self.output = self._random.standard_normal((_DIMENSIONS, 2), np.float32)
        self.bias = np.zeros(2, np.float32)

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for a text of any length. Null and blank texts embed as the zero vector."""
        return map_text_blocks(self.scorer(), "double", text)

    def scorer(self) -> Callable[[pa.Array], pa.Array]:
        """Return a function that scores an array of texts.

        Mean pooling and the output layer are both linear, so each embedding is projected once up front.
        Executors then need only one scalar per n-gram: its contribution to the difference between the two logits.
        """
        return partial(
            _score_block,
            self.embeddings @ np.diff(self.output)[:, 0],
            float(np.diff(self.bias)[0]),
        )

    def learn(self, examples: TrainingExamples) -> ToxicityModel:
        """Minimise cross-entropy, using sparse AdaGrad updates for the embeddings and Adam for the output layer."""
        batches = examples.batches(_TEXTS_PER_STEP, _EPOCHS, _LEAST_STEPS, self._random)
        optimizer = Adam([self.output, self.bias], _OUTPUT_RATE, len(batches))
        lr_factors = _compute_learning_rate_factors(examples)
        squared_grad_sums = np.full(len(self.embeddings), 1e-8)
        for batch in map(np.unique, batches):
            bags = SubwordBags(examples.texts.take(batch))
            active_buckets = pa.array(bags.buckets).dictionary_encode()
            rows = active_buckets.dictionary.to_numpy()
            row_of_gram = active_buckets.indices.to_numpy()
            vectors = self.embeddings[rows]
            direction = np.diff(self.output)[:, 0]
            dilutions = np.where(
                examples.labels[batch],
                self._random.uniform(1, _MAX_DILUTION, len(batch)),
                1,
            )
            sizes = np.maximum(bags.sizes, 1) * dilutions
            margins = bags.sum_per_text(
                (vectors @ direction)[row_of_gram]
            ) / sizes + np.diff(self.bias)

            errors = (sigmoid(margins) - examples.labels[batch]) / len(batch)
            grads = np.bincount(
                row_of_gram, bags.sum_per_gram(errors / sizes), len(rows)
            )
            squared_grad_sums[rows] += grads**2 * (direction @ direction)
            learning_rates = (
                _EMBEDDING_RATE * lr_factors[rows] / np.sqrt(squared_grad_sums[rows])
            )
            self.embeddings[rows] = vectors - np.outer(
                (learning_rates * grads).astype(np.float32), direction
            )
            optimizer.step(
                [np.outer(grads @ vectors, [-1, 1]), errors.sum() * np.array([-1, 1])]
            )
        self.bias[1] += examples.log_odds_shift
        return self


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 32 << 20
) -> ToxicityModel:
    """Fit a model to ``(doc_id, label)`` on a sample of at most ``max_rows`` whole texts and ``max_bytes`` bytes.

    See :func:`tocsin.llm.training.sample_examples` for how invalid rows are handled. Other columns are never read.
    """
    return ToxicityModel().learn(sample_examples(docs, labels, max_rows, max_bytes))


def _compute_learning_rate_factors(examples: TrainingExamples) -> np.ndarray:
    """Return a learning rate multiplier per n-gram that grows with how much its frequency differs between the labels.

    Only a few words make a text toxic. With a uniform learning rate, the many neutral n-grams would overfit.
    """
    counts = np.zeros((2, 1 << _BUCKET_BITS))
    for label, bucket_counts in enumerate(counts):
        texts = examples.texts.filter(examples.labels == label)
        for bags in map(SubwordBags, iter_text_blocks(texts)):
            np.add.at(bucket_counts, bags.buckets, bags.texts_per_gram())
    label_totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / label_totals + _PRIOR_COUNT / label_totals.sum()
    return np.abs(np.log(frequencies[1] / frequencies[0])) ** 3


def _score_block(
    gram_margins: np.ndarray,
    bias: float,
    texts: pa.Array,
    part_bytes: int = BLOCK_BYTES,
) -> pa.Array:
    """Score a block of texts. Long texts use overlapping chunks, subtracting each overlap to avoid double counting."""

    def compute_margins_and_sizes(block: pa.Array) -> np.ndarray:
        bags = SubwordBags(block)
        return np.array(
            [bags.sum_per_text(gram_margins[bags.buckets]), bags.sizes], float
        )

    current, *remaining = parts(texts, part_bytes)
    sums = compute_margins_and_sizes(current)
    for part in remaining:
        overlap = current[0].as_py()[1 - max(_GRAM_LENGTHS) :]
        current = wrap_texts(part, overlap, "")
        sums += compute_margins_and_sizes(current) - compute_margins_and_sizes(
            pa.array([overlap])
        )
    return pa.array(sigmoid(sums[0] / np.maximum(sums[1], 1) + bias))
