"""Shared training utilities for the classifiers: folds, bounded sampling of labelled texts, and an optimizer."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Fold:
    """A deterministic fold: the documents where ``crc32(string(doc_id)) % modulus == remainder``."""

    remainder: int
    modulus: int

    def holds(self) -> Column:
        """Return whether a row is in this fold; false for a null id."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.modulus).eqNullSafe(
            self.remainder
        )

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows in all other folds. Rows with a null id belong to no fold and are dropped."""
        return df.filter(F.col("doc_id").isNotNull() & ~self.holds())


@dataclass(frozen=True)
class TrainingExamples:
    """Texts with labels 0 and 1. Add ``log_odds_shift`` to a fitted logit to correct for class-balanced sampling."""

    texts: pa.Array
    labels: np.ndarray
    log_odds_shift: float = 0.0

    def batches(
        self, size: int, epochs: int, min_steps: int, rng: np.random.Generator
    ) -> np.ndarray:
        """Return one row of shuffled example indices per step, adding epochs if needed to reach ``min_steps``."""
        if not (count := len(self.labels)):
            return np.zeros((0, size), np.int64)
        order = np.concatenate(
            [
                rng.permutation(count)
                for _ in range(max(epochs, math.ceil(min_steps * size / count)))
            ]
        )
        return order[: len(order) // size * size].reshape(-1, size)


@scratch_scope()
def sample_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> TrainingExamples:
    """Collect whole texts for ``(doc_id, label)``, up to ``max_rows // 2`` rows per label and ``max_bytes`` in total.

    Sampling is hash-based, so it is deterministic. Null texts are treated as empty and rows are deduplicated. Ids that
    are null, have no label of 0 or 1, or have both labels are dropped.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "doc_id is not null and label in (0, 1)"
    )
    deduped = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    deduped = materialize(deduped.filter("label = highest").drop("highest"))
    strata = [
        deduped.filter(f"label = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows // 2)
        for label in (0, 1)
    ]
    texts = docs.select(
        "doc_id", F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")
    )
    candidates = texts.join(F.broadcast(DataFrame.union(*strata)), "doc_id")
    candidates = materialize(
        candidates.select(F.xxhash64("text", "doc_id").alias("draw"), "label", "text")
    )

    selected_hashes, remaining_bytes = [], max_bytes
    for row_hash, size in (
        candidates.select("draw", F.octet_length("text"))
        .distinct()
        .orderBy("draw")
        .take(max_rows)
    ):
        if size <= remaining_bytes:
            selected_hashes.append(row_hash)
            remaining_bytes -= size
    sample_keys = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = (
        candidates.join(F.broadcast(sample_keys), "draw")
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )

    label_counts = deduped.selectExpr(
        "count_if(label = 0)", "count_if(label = 1)"
    ).first()
    neg_weight, pos_weight = (max(count / (max_rows // 2), 1) for count in label_counts)
    return TrainingExamples(
        sample["text"].combine_chunks(),
        sample["label"].to_numpy(),
        math.log(pos_weight / neg_weight),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimizer with linear learning rate decay to zero. Parameters are updated in place."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, total_steps: int
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = total_steps
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        self._taken += 1
        step_size = self._rate * (1 - (self._taken - 1) / self._steps)
        step_size *= math.sqrt(1 - 0.999**self._taken) / (1 - 0.9**self._taken)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
