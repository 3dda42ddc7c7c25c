import math
import random
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    junk,
    generate_text,
)
from tests.support import rows_of
from tocsin.llm import quality
from tocsin.llm.arrays import GOLDEN_RATIO_64
from tocsin.llm.quality import QualityModel, fit_quality
from tocsin.llm.toxicity import fit_toxicity
from tocsin.llm.training import sample_examples

LABELS_SCHEMA = "doc_id long, label int"

# Synthetic insults and their misspellings.
INSULTS = ["grobblewock", "fuzzwhumph", "quibberjax"]
MISSPELLED_INSULTS = ["grobb1ewock", "FUZZWHUMPPH", "qu*bberjax"]


def generate_toxic_text(seed, insults):
    rng = random.Random(seed)
    words = generate_text(4, seed).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def fit_classifier(spark, fit, negatives, positives):
    labels = spark.createDataFrame(
        enumerate([0] * len(negatives) + [1] * len(positives)), LABELS_SCHEMA
    )
    return fit(
        make_documents_df(spark, enumerate(negatives + positives), clashing=True),
        labels,
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    return fit_classifier(
        spark,
        fit_quality,
        [junk(seed) for seed in range(300)],
        [generate_text(9, seed) for seed in range(300)],
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    toxic_texts = [generate_toxic_text(seed, INSULTS) for seed in range(300, 360)]
    return fit_classifier(
        spark,
        fit_toxicity,
        [generate_text(4, seed) for seed in range(300)],
        toxic_texts,
    )


def test_quality_model_generalizes_to_unseen_texts(quality_model):
    seeds = range(1000, 1100)
    good_scores = quality_model.score_block(
        pa.array([generate_text(12, seed) for seed in seeds])
    ).to_numpy()
    junk_scores = quality_model.score_block(
        pa.array([junk(seed) for seed in seeds])
    ).to_numpy()
    assert np.mean(good_scores >= 0.3) >= 0.98 and np.mean(junk_scores < 0.3) >= 0.95


def test_junk_with_high_quality_prefix_scores_low(quality_model):
    text = generate_text(100, 0) + "".join(map(junk, range(300)))
    assert quality_model.score_block(pa.array([text]))[0].as_py() < 0.3


@pytest.mark.parametrize("length", [0, 4, 127, 128, 129, 248, 249, 255])
def test_chunks_cover_every_window_of_a_text(length):
    data = np.arange(length, dtype=np.uint8)
    offsets = np.array([0, length])
    (count,) = quality.count_chunks(np.array([length]))
    chunks = quality.extract_chunks(
        data, offsets, np.zeros(count, int), np.arange(count)
    )
    windows = [
        set(range(start, min(start + quality.FILTER_BYTES, length)))
        for start in range(length)
    ]
    assert count >= 1 and all(
        any(window <= set(chunk) for chunk in chunks) for window in windows
    )


def reference_logit(model, text):
    """Compute the logit with a naive forward pass, one window and one chunk at a time."""
    data = list(text.encode())
    starts = sorted({*range(0, len(data) - 128, 120), max(len(data) - 128, 0)})
    logits = []
    for chunk in ((data[start : start + 128] + [256] * 128)[:128] for start in starts):
        conv_outputs = [
            model.embedding[chunk[i : i + 5]].ravel() @ model.filters
            for i in range(124)
        ]
        pooled = np.maximum(np.max(conv_outputs, axis=0) + model.filter_bias, 0)
        logits.append(
            np.maximum(pooled @ model.hidden + model.hidden_bias, 0) @ model.output
            + model.output_bias
        )
    return float(np.mean(logits))


def test_quality_scores_and_loss_match_reference_forward_pass(quality_model):
    texts = ["", "é", generate_text(3, 1) + junk(1), junk(0) * 9 + generate_text(80, 2)]
    logits = np.array([reference_logit(quality_model, text) for text in texts])
    assert quality_model.score_block(pa.array(texts)).to_numpy() == pytest.approx(
        1 / (1 + np.exp(-logits)), abs=1e-4
    )
    loss, _ = quality_model.loss_and_gradients(pa.array(texts), np.zeros(len(texts)))
    assert loss == pytest.approx(np.logaddexp(0, logits).mean(), rel=1e-4)


def test_quality_gradients_match_finite_differences():
    model = QualityModel()
    rng = np.random.default_rng(0)
    for name, values in vars(model).items():
        if isinstance(values, np.ndarray):
            setattr(model, name, values + 0.1 * rng.standard_normal(values.shape))
    texts = pa.array([generate_text(90, 0), junk(0), ""])
    labels = np.array([1, 0, 0])
    loss, gradients = model.loss_and_gradients(texts, labels)
    for values, gradient in zip(model.parameters(), gradients, strict=True):
        values += (delta := 1e-7 * rng.standard_normal(values.shape))
        assert model.loss_and_gradients(texts, labels)[0] - loss == pytest.approx(
            (gradient * delta).sum(), rel=1e-2
        )
        values -= delta


def test_toxicity_model_generalizes_to_unseen_texts_and_misspellings(toxicity_model):
    seeds = range(1000, 1100)
    score = toxicity_model.scorer()
    assert (
        np.mean(
            score(pa.array([generate_text(4, seed) for seed in seeds])).to_numpy() < 0.5
        )
        >= 0.98
    )
    for insults in (INSULTS, MISSPELLED_INSULTS):
        assert (
            np.mean(
                score(
                    pa.array([generate_toxic_text(seed, insults) for seed in seeds])
                ).to_numpy()
                >= 0.5
            )
            >= 0.95
        )


def reference_hashed_ngrams(text):
    words = [f"<{word}>" for word in text.lower().split()]
    ngrams = [
        word[i : i + size]
        for word in words
        for size in (3, 4, 5)
        for i in range(len(word) - size + 1)
    ]
    return [
        reduce(
            lambda acc, char: (acc + ord(char)) * int(GOLDEN_RATIO_64) % 2**64, ngram, 0
        )
        >> 44
        for ngram in ngrams
    ]


@pytest.mark.parametrize("part_bytes", [4, 9, 50])
def test_toxicity_score_is_independent_of_chunk_size(toxicity_model, part_bytes):
    text = pa.array(
        [
            f"{generate_text(3, 0, 'cc').replace(' ', '')}{INSULTS[0]} {generate_text(4, 1)}"
        ]
    )
    unchunked = toxicity_model.scorer()(text)
    chunked = toxicity_model.scorer()(text, part_bytes)
    assert 0 < unchunked[0].as_py() < 1 and chunked[0].as_py() == pytest.approx(
        unchunked[0].as_py(), rel=1e-9
    )


def test_toxicity_score_matches_softmax_of_projected_mean_embedding(toxicity_model):
    for num_sentences in (1, 4, 8, 16):
        text = f"{generate_text(num_sentences, 5)} {INSULTS[0]}"
        mean = toxicity_model.embeddings[reference_hashed_ngrams(text)].mean(
            axis=0, dtype=float
        )
        logits = mean @ toxicity_model.output + toxicity_model.bias
        expected = math.exp(logits[1] - np.logaddexp(*logits))
        assert toxicity_model.scorer()(pa.array([text]))[0].as_py() == pytest.approx(
            expected, abs=1e-4
        )


def test_edge_case_rows_are_scored_without_truncation(
    spark, quality_model, toxicity_model
):
    toxic_suffix_text = generate_text(1000, 0) * 30 + f" {INSULTS[0]}" * 50_000
    docs = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " "),
            (None, "😀"),
            (None, "😀"),
            (4, toxic_suffix_text),
        ],
        True,
    )
    score_columns = {
        "good": quality_model.score("text"),
        "toxic": toxicity_model.score("text"),
    }
    rows = rows_of(docs.withColumns(score_columns).drop("text"))
    scores_by_id = {row["doc_id"]: (row["good"], row["toxic"]) for row in rows}
    assert len(rows) == 6 and all(
        0 <= score <= 1 for pair in scores_by_id.values() for score in pair
    )
    assert (
        scores_by_id[1] == scores_by_id[2]
        and scores_by_id[4][1] > 0.5 > scores_by_id[2][1]
    )
    assert_extra_columns_preserved(rows)
    assert rows_of(make_documents_df(spark, []).withColumns(score_columns)) == []


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_score_defaults_to_one_half_without_labels(spark, fit):
    model = fit(make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert (
        make_documents_df(spark, [(1, "any text")])
        .select(model.score("text"))
        .first()[0]
        == 0.5
    )


def test_training_sample_is_bounded_balanced_and_deterministic(spark):
    docs = make_documents_df(
        spark, [(doc_id, f"text {doc_id:04}") for doc_id in range(440)]
    )
    labels = spark.createDataFrame(
        [(doc_id, int(doc_id < 40)) for doc_id in range(440)], LABELS_SCHEMA
    )
    examples = sample_examples(docs, labels, max_rows=80, max_bytes=10_000)
    assert np.bincount(examples.labels).tolist() == [
        40,
        40,
    ] and examples.log_odds_shift == pytest.approx(-math.log(10))
    assert (
        sample_examples(docs.repartition(5), labels, max_rows=80, max_bytes=95).texts
        == examples.texts[:10]
    )


def test_invalid_conflicting_and_unmatched_labels_are_excluded(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "twice"),
            (1, "twice"),
            (2, "disputed"),
            (3, "unrated"),
            (4, None),
            (None, "no id"),
        ],
    )
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (3, 7),
        (4, 0),
        (None, 1),
        (5, 1),
    ]
    examples = sample_examples(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_rows=100, max_bytes=100
    )
    assert sorted(zip(examples.texts.to_pylist(), examples.labels)) == [
        ("", 0),
        ("twice", 1),
    ]
