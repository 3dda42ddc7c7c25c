"""Language identification with one Kneser-Ney character model per language.

Spark counts all n-grams in the training texts. Each text is assigned the language with the lowest cross-entropy in
bits per symbol. A 10% holdout of the labelled texts is also scored by models trained without it. This gives a
baseline cross-entropy per language, used to calibrate both the rejection threshold and the confidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.arrays import segment_sums
from tocsin.llm.kneser_ney import KneserNey, iter_ngram_chunks, build_symbol_table
from tocsin.llm.texts import BLOCK_BYTES, iter_text_blocks, map_text_blocks
from tocsin.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Sampling buckets hashes on a log scale. Each bucket grows the cumulative sample by about 1 / _HISTOGRAM_LEVELS.
_HISTOGRAM_LEVELS = 16

_HOLDOUT_MODULUS = 10
_MIN_HOLDOUT_SIZE = 20

# Length in symbols at which a text deviates twice as much from the baseline cross-entropy as a very long one.
_NOISY_LENGTH = 200

_SHARPNESS_GRID = [2 ** (step / 2) for step in range(-10, 7)]
_NGRAMS_PER_FLUSH = 1 << 20

_PREDICTION_SCHEMA = "struct<language: string, closest: string, rejected: boolean, confidence: double, cross_entropy: double>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language models, sorted by label in code point order, and their calibration parameters."""

    models: dict[str, KneserNey]
    symbols: np.ndarray
    usual_entropies: np.ndarray
    tolerance: float = np.inf
    sharpness: float = 1.0

    def identify(self, text: Column | str) -> Column:
        """Return a struct column with the language prediction for a full text of any length.

        ``closest`` is the language with the lowest ``cross_entropy``, with ties going to the first in sort order.
        ``confidence`` is its probability among the trained languages. ``language`` equals ``closest``, or 'und' if
        the text is ``rejected`` as out of distribution. Null texts, texts without letters, and all texts scored by
        an empty model are rejected, with ``closest`` set to 'und', confidence 0 and a null cross-entropy.
        """
        return map_text_blocks(
            self.identify_block, _PREDICTION_SCHEMA, _null_if_no_letters(text)
        )

    def identify_block(self, texts: pa.Array) -> pa.Array:
        """Predict the language of each text in a block."""
        entropies, lengths = self.cross_entropies(texts)
        # Append an "undetermined" class, which is selected only when no language can be scored.
        labels = np.array([*self.models, UNDETERMINED])
        unscorable = (lengths == 0) | (not self.models)
        entropies = np.column_stack([entropies, np.where(unscorable, -1, np.inf)])
        closest = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        odds = np.exp(
            self.sharpness
            * np.sqrt(lengths[:, None])
            * (min_entropy[:, None] - entropies)
        )
        excess = (
            min_entropy - np.append(self.usual_entropies, 0)[closest]
        ) / _length_noise_factor(lengths)
        rejected = unscorable | (excess > self.tolerance)
        fields = {
            "language": np.where(rejected, UNDETERMINED, labels[closest]),
            "closest": labels[closest],
            "rejected": rejected,
            "confidence": np.where(unscorable, 0, 1 / odds.sum(axis=1)),
            "cross_entropy": pa.array(min_entropy, mask=unscorable),
        }
        return pa.record_batch(fields).to_struct_array()

    def cross_entropies(
        self, texts: pa.Array, chunk_bytes: int = BLOCK_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's cross-entropy per language in bits per symbol, and its symbol count."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for grams, offsets in iter_ngram_chunks(self.symbols, texts, chunk_bytes):
            encoded = pa.array(grams).dictionary_encode()
            unique_grams = encoded.dictionary.to_numpy()
            indices = encoded.indices.to_numpy().astype(np.int64)
            for totals, model in zip(bits.T, self.models.values()):
                totals += segment_sums(model.bits(unique_grams)[indices], offsets)
            lengths += np.diff(offsets)
        return bits / np.maximum(lengths, 1)[:, None], lengths


@scratch_scope()
def fit_languages(
    docs: DataFrame, *, reject_rate: float = 0.005, max_bytes: int | None = None
) -> LanguageModel:
    """Train on the full ``text`` of rows with a ``lang`` and at least one letter. Rows are not deduplicated.

    About ``reject_rate`` of the texts in trained languages will be rejected, or none if there are fewer than roughly
    200 training texts. All texts are counted without n-gram pruning; only each language's distinct n-grams are
    collected to the driver.

    For quick experiments, ``max_bytes`` caps the training data. The budget is split evenly across languages, and
    those over budget are sampled by hash. A text that exceeds the per-language budget on its own is excluded.
    """
    symbols = build_symbol_table()
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_HOLDOUT_MODULUS)) == 0
    texts = (
        docs.select("lang", "text")
        .dropna()
        .withColumns({"text": F.make_valid_utf8("text"), "held": is_holdout})
    )
    if max_bytes is not None:
        texts = materialize(_sample_per_language(texts, max_bytes))
    partial_counts = texts.mapInArrow(
        partial(_count_partition_ngrams, symbols),
        "lang string, held boolean, gram bigint, count bigint",
    )
    agg_exprs = F.expr("sum(count) as count"), F.expr("sum(if(held, 0, count)) as rest")
    counts = partial_counts.groupBy("lang", "gram").agg(*agg_exprs).toArrow()

    def fit_model(lang: str, count_col: str) -> KneserNey:
        lang_counts = counts.filter(
            pc.and_(pc.equal(counts["lang"], lang), pc.greater(counts[count_col], 0))
        )
        return KneserNey(
            lang_counts["gram"].to_numpy(), lang_counts[count_col].to_numpy()
        )

    languages = sorted(counts["lang"].unique().to_pylist())
    uncalibrated = LanguageModel(
        {lang: fit_model(lang, "rest") for lang in languages},
        symbols,
        np.zeros(len(languages)),
    )
    calibrated = (
        _calibrate(uncalibrated, texts.filter("held"), reject_rate)
        if languages
        else uncalibrated
    )
    return replace(
        calibrated, models={lang: fit_model(lang, "count") for lang in languages}
    )


def _calibrate(
    model: LanguageModel, holdout: DataFrame, reject_rate: float
) -> LanguageModel:
    """Fit baseline cross-entropies, the rejection threshold and confidence sharpness on a labelled holdout set."""

    def compute_metrics(texts: pa.Array) -> pa.Array:
        entropies, lengths = model.cross_entropies(texts)
        fields = {
            "entropies": entropies.tolist(),
            "length": lengths,
            "spread": _length_noise_factor(lengths),
        }
        return pa.record_batch(fields).to_struct_array()

    metrics = map_text_blocks(
        compute_metrics,
        "struct<entropies: array<double>, length: bigint, spread: double>",
        "text",
    )
    lang_idx = (F.array_position(F.lit(list(model.models)), F.col("lang")) - 1).cast(
        "int"
    )
    scored = materialize(
        holdout.select(lang_idx.alias("number"), metrics.alias("of")).select(
            "number", "of.*"
        )
    )
    scored = scored.filter("length > 0 and number >= 0").withColumn(
        "entropy", F.get("entropies", "number")
    )
    if (count := scored.count()) < _MIN_HOLDOUT_SIZE:
        return model

    mean = F.round(F.sum(F.col("entropy") * F.col("length")) / F.sum("length"), 4)
    means = dict(scored.groupBy("number").agg(mean).take(len(model.models)))
    baselines = [means.get(lang_idx, np.inf) for lang_idx in range(len(model.models))]
    excess = (F.col("entropy") - F.get(F.lit(baselines), "number")) / F.col("spread")
    # Round to limit the number of distinct values the exact percentile keeps in memory.
    threshold = F.percentile(F.ceil(excess * 100) / 100, 1 - reject_rate)
    tolerance, *losses = scored.agg(
        threshold, *(_log_loss(candidate, count) for candidate in _SHARPNESS_GRID)
    ).first()
    sharpness = _SHARPNESS_GRID[np.argmin(losses)]
    return replace(
        model,
        usual_entropies=np.array(baselines),
        tolerance=tolerance,
        sharpness=sharpness,
    )


def _null_if_no_letters(text: Column | str) -> Column:
    column = F.col(text) if isinstance(text, str) else text
    return F.when(column.rlike(r"\p{L}"), column)


def _length_noise_factor(lengths: np.ndarray) -> np.ndarray:
    return 1 + np.sqrt(_NOISY_LENGTH / np.maximum(lengths, 1))


def _log_loss(sharpness: float, num_samples: int) -> Column:
    """Return the mean log loss. As in Platt scaling, assume one wrong label to avoid overconfidence."""
    scale = sharpness * F.sqrt("length")
    min_entropy = F.array_min("entropies")
    odds = F.aggregate(
        "entropies",
        F.lit(0.0),
        lambda acc, entropy: acc + F.exp(scale * (min_entropy - entropy)),
    )
    expected = F.col("entropy") + (F.array_max("entropies") - F.col("entropy")) / (
        num_samples + 2
    )
    return F.avg(F.log(odds) + scale * (expected - min_entropy))


def _count_partition_ngrams(
    symbols: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams block by block, pre-aggregating the counts in a bounded buffer."""

    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(counts).group_by(
            ["lang", "held", "gram"], use_threads=False
        )
        return (
            groups.aggregate([("count", "sum")])
            .rename_columns({"count_sum": "count"})
            .to_batches()
        )

    buffer, num_rows = [], 0
    for batch in batches:
        for counts in _count_block_ngrams(symbols, batch):
            buffer.append(counts)
            if (num_rows := num_rows + len(counts)) >= _NGRAMS_PER_FLUSH:
                yield from merge_counts(buffer)
                buffer, num_rows = [], 0
    if num_rows:
        yield from merge_counts(buffer)


def _count_block_ngrams(
    symbols: np.ndarray, batch: pa.RecordBatch
) -> Iterator[pa.Table]:
    for lang, is_holdout in set(
        zip(batch["lang"].to_pylist(), batch["held"].to_pylist())
    ):
        texts = batch["text"].filter(
            pc.and_(pc.equal(batch["lang"], lang), pc.equal(batch["held"], is_holdout))
        )
        for block in iter_text_blocks(texts):
            for chunk, _ in iter_ngram_chunks(symbols, block, BLOCK_BYTES):
                grams, counts = np.unique(chunk, return_counts=True)
                labels = {
                    "lang": pa.repeat(lang, len(grams)),
                    "held": pa.repeat(is_holdout, len(grams)),
                }
                yield pa.table(labels | {"gram": grams, "count": counts})


def _sample_per_language(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Sample each language's texts in hash order up to its byte budget, using a histogram to find the cutoff."""
    bucketed = texts.withColumn(
        "level",
        F.floor(
            F.log1p(F.shiftrightunsigned(F.xxhash64("text"), 1)) * _HISTOGRAM_LEVELS
        ),
    )
    histogram = materialize(
        bucketed.groupBy("lang", "level").agg(
            F.sum(F.octet_length("text")).alias("bytes")
        )
    )
    budget = max_bytes // max(histogram.select("lang").distinct().count(), 1)
    running_bytes = F.sum("bytes").over(Window.partitionBy("lang").orderBy("level"))
    selected = (
        histogram.filter(F.col("bytes") <= budget)
        .withColumn("so_far", running_bytes)
        .filter(F.col("so_far") <= budget)
    )
    return bucketed.join(
        materialize(selected.select("lang", "level")), ["lang", "level"], "semi"
    ).drop("level")
