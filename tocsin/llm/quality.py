"""A text quality classifier based on a small byte-level convolutional network.

Each text is split into overlapping chunks. Filters are convolved over each chunk's byte embeddings and max-pooled.
A hidden layer scores the chunk from the pooled features, so it can also respond to absent patterns, and the mean
chunk logit gives the text's probability. The network is trained on a bounded sample; scoring requires no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from tocsin.llm.arrays import lengths_to_offsets, owners, concat_ranges, segment_sums
from tocsin.llm.texts import to_byte_buffer, map_text_blocks
from tocsin.llm.training import Adam, TrainingExamples, sample_examples, sigmoid

CHUNK_BYTES = 128
FILTER_BYTES = 5

# Chunks overlap by more than the filter width, so every convolution window fits entirely within a chunk.
CHUNK_STRIDE = 120

_PADDING = 256
_EMBEDDING, _FILTERS, _HIDDEN = 8, 32, 32

_EPOCHS, _LEAST_STEPS, _RATE = 3, 300, 0.01
_TEXTS_PER_BATCH = 16
_CHUNKS_PER_BATCH = 32


def count_chunks(lengths: np.ndarray) -> np.ndarray:
    """Return the number of chunks needed for each text length. An empty text has one chunk."""
    return -(-np.maximum(lengths - CHUNK_BYTES, 0) // CHUNK_STRIDE) + 1


def extract_chunks(
    data: np.ndarray, offsets: np.ndarray, text_idx: np.ndarray, chunk_idx: np.ndarray
) -> np.ndarray:
    """Extract chunks by text and chunk index. The last chunk aligns with the text's end; only short texts are padded."""
    starts = offsets[text_idx]
    ends = offsets[text_idx + 1]
    chunk_starts = np.maximum(
        np.minimum(starts + chunk_idx * CHUNK_STRIDE, ends - CHUNK_BYTES), starts
    )
    positions = chunk_starts[:, None] + np.arange(CHUNK_BYTES)
    chunks = np.full(positions.shape, _PADDING)
    in_bounds = positions < ends[:, None]
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks


def _batch_chunks(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the chunk count per text and an iterator over batches of chunks."""
    data, offsets = to_byte_buffer(texts)
    counts = count_chunks(np.diff(offsets))
    text_idx = owners(counts)
    chunk_idx = concat_ranges(0, counts)
    batches = (
        slice(start, start + _CHUNKS_PER_BATCH)
        for start in range(0, len(text_idx), _CHUNKS_PER_BATCH)
    )
    return counts, (
        extract_chunks(data, offsets, text_idx[batch], chunk_idx[batch])
        for batch in batches
    )


class QualityModel:
    """The classifier network and its weights. An untrained model scores every text 0.5."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.embedding = self._random.standard_normal(
            (_PADDING + 1, _EMBEDDING), np.float32
        )
        self.filters = self._scaled_normal(FILTER_BYTES * _EMBEDDING, _FILTERS)
        self.hidden = self._scaled_normal(_FILTERS, _HIDDEN)
        self.filter_bias = np.zeros(_FILTERS, np.float32)
        self.hidden_bias = np.zeros(_HIDDEN, np.float32)
        self.output = np.zeros(_HIDDEN, np.float32)
        self.output_bias = np.zeros(1, np.float32)

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for a full text of any length. Null is scored as an empty string."""
        return map_text_blocks(self.score_block, "double", text)

    def score_block(self, texts: pa.Array) -> pa.Array:
        """Score a block of texts, rounding to five decimal places."""
        counts, batches = _batch_chunks(texts)
        batch_logits = [
            self._rate_chunks(self._convolve(chunks).max(axis=0))[-1]
            for chunks in batches
        ]
        logits = np.concatenate(batch_logits, dtype=float)
        return pa.array(
            sigmoid(segment_sums(logits, lengths_to_offsets(counts)) / counts).round(5)
        )

    def learn(self, examples: TrainingExamples) -> QualityModel:
        """Train by minimising text-level log loss. Each step uses all chunks of the texts in its batch."""
        batches = examples.batches(
            _TEXTS_PER_BATCH, _EPOCHS, _LEAST_STEPS, self._random
        )
        optimizer = Adam(self.parameters(), _RATE, len(batches))
        for batch in map(np.unique, batches):
            optimizer.step(
                self.loss_and_gradients(
                    examples.texts.take(batch), examples.labels[batch]
                )[1]
            )
        self.output_bias += examples.log_odds_shift
        return self

    def parameters(self) -> list[np.ndarray]:
        layers = [
            self.filters,
            self.filter_bias,
            self.hidden,
            self.hidden_bias,
            self.output,
            self.output_bias,
        ]
        return [self.embedding, *layers]

    def loss_and_gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Compute a batch's mean log loss and gradients, storing only each filter's peak per chunk."""
        counts, batches = _batch_chunks(texts)
        batch_peaks = [self._peaks(chunks) for chunks in batches]
        maxima, peak_bytes = map(np.concatenate, zip(*batch_peaks))
        pooled, hidden, chunk_logits = self._rate_chunks(maxima)
        logits = segment_sums(chunk_logits, lengths_to_offsets(counts)) / counts

        grad_logits = np.repeat(
            (sigmoid(logits) - labels) / counts / len(labels), counts
        ).astype(hidden.dtype)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)
        grad_peaks = grad_hidden @ self.hidden.T * (pooled > 0)
        # Accumulate the peak gradients by window position, byte value and filter.
        flat_indices = (
            peak_bytes[:, :, pos] * _FILTERS + np.arange(_FILTERS)
            for pos in range(FILTER_BYTES)
        )
        grad_bytes = np.stack(
            [
                np.bincount(
                    idx.ravel(), grad_peaks.ravel(), len(self.embedding) * _FILTERS
                )
                for idx in flat_indices
            ]
        )
        grad_bytes = grad_bytes.reshape(FILTER_BYTES, -1, _FILTERS)
        grad_filters = (self.embedding.T @ grad_bytes).reshape(self.filters.shape)
        grad_embedding = (
            grad_bytes @ self.filters.reshape(FILTER_BYTES, _EMBEDDING, _FILTERS).mT
        ).sum(axis=0)
        gradients = [
            grad_embedding,
            grad_filters,
            grad_peaks.sum(axis=0),
            pooled.T @ grad_hidden,
            grad_hidden.sum(axis=0),
        ]
        gradients += [grad_logits @ hidden, grad_logits.sum(keepdims=True)]
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradients

    def _peaks(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's maximum activation per chunk and the byte window that produced it."""
        activations = self._convolve(chunks)
        maxima = activations.max(axis=0)
        peak_idx = (
            (activations == maxima)
            * np.arange(len(activations), dtype=np.uint8)[:, None, None]
        ).max(axis=0)
        windows = sliding_window_view(chunks.astype(np.int16), FILTER_BYTES, axis=1)
        return maxima, windows[np.arange(len(chunks))[:, None], peak_idx]

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Convolve the filters over the embedded chunks. The result has shape (positions, chunks, filters)."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = (
            sliding_window_view(embedded, len(self.filters), axis=1)[:, ::_EMBEDDING]
            .swapaxes(0, 1)
            .copy()
        )
        return (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            -1, len(chunks), _FILTERS
        )

    def _rate_chunks(
        self, maxima: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        pooled = np.maximum(maxima + self.filter_bias, 0)
        hidden = np.maximum(pooled @ self.hidden + self.hidden_bias, 0)
        return pooled, hidden, hidden @ self.output + self.output_bias

    def _scaled_normal(self, fan_in: int, fan_out: int) -> np.ndarray:
        return (
            self._random.standard_normal((fan_in, fan_out), np.float32) * fan_in**-0.5
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, max_bytes: int = 32 << 20
) -> QualityModel:
    """Train on ``(doc_id, label)`` using a sample of at most ``max_rows`` full texts and ``max_bytes`` bytes.

    See :func:`tocsin.llm.training.sample_examples` for how edge cases are handled. Other columns are never read.
    """
    return QualityModel().learn(sample_examples(docs, labels, max_rows, max_bytes))
