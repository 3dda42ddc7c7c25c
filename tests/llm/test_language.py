import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import rows_of
from tocsin.llm.kneser_ney import ORDER, KneserNey, extract_char_ngrams
from tocsin.llm.language import fit_languages


def reference_ngrams(text):
    padded = " " * (ORDER - 1) + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + ORDER] for start in range(len(padded) - ORDER + 1)]


def reference_probability(counts, ngram):
    """Return the textbook interpolated Kneser-Ney probability, given counts of n-grams of the same order."""
    if not ngram:
        return 2**-16
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = (n1 + 3) / (n1 + 2 * n2 + 4)
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (seed, generate_text(1 + seed % 9, seed, language), language)
        for seed in range(300)
        for language in SYLLABLES
    ]
    edge_cases = [
        (None, None, "aa"),
        (None, "unlabelled words", None),
        (None, "123", "no letters"),
        rows[0],
    ]
    return make_documents_df(spark, rows + edge_cases, clashing=True)


@pytest.fixture(scope="module")
def model(training):
    return fit_languages(training, reject_rate=0.05)


def test_surprisal_matches_reference_kneser_ney(model):
    train_texts = [generate_text(6, seed, "bb") for seed in range(3)]
    test_texts = ["", "Wäter, 12 qx ЖУК!", "...", generate_text(1, 9, "bb")]
    fitted = KneserNey(
        *np.unique(
            extract_char_ngrams(model.symbols, pa.array(train_texts))[0],
            return_counts=True,
        )
    )
    ngrams, offsets = extract_char_ngrams(model.symbols, pa.array(test_texts))
    counts = Counter(ngram for text in train_texts for ngram in reference_ngrams(text))
    expected = [
        -math.log2(reference_probability(counts, ngram))
        for text in test_texts
        for ngram in reference_ngrams(text)
    ]
    assert np.diff(offsets).tolist() == [
        len(reference_ngrams(text)) for text in test_texts
    ]
    assert fitted.bits(ngrams) == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("context", ["   ", " ka", "qlo", "qqq"])
def test_conditional_probabilities_sum_to_one(model, context):
    ngrams = np.arange(1 << 16, dtype=np.uint64) << 48 | int.from_bytes(
        context.encode("utf-16-le"), "little"
    )
    assert np.sum(2 ** -model.models["aa"].bits(ngrams)) == pytest.approx(1, abs=1e-5)


def test_classifies_unseen_texts_with_expected_reject_rate(model):
    cases = [
        (generate_text(1 + seed % 9, seed, language), language)
        for seed in range(1000, 1200)
        for language in SYLLABLES
    ]
    predictions = model.identify_block(
        pa.array([text for text, _ in cases])
    ).to_pylist()
    assert [prediction["closest"] for prediction in predictions] == [
        language for _, language in cases
    ]
    assert 0 < np.mean([prediction["rejected"] for prediction in predictions]) < 0.1
    assert np.mean([prediction["confidence"] for prediction in predictions]) > 0.9


def test_rejects_unknown_language(model):
    (prediction,) = model.identify_block(
        pa.array(["Nothing like this was among the training texts."])
    ).to_pylist()
    assert (
        prediction["rejected"]
        and prediction["language"] == "und"
        and prediction["closest"] in SYLLABLES
    )


def test_identify_handles_edge_case_rows(spark, model):
    mostly_bb = generate_text(500, 0, "aa") + generate_text(1000, 0, "bb") * 30
    docs = make_documents_df(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3 😀"),
            (None, "ka"),
            (None, "ka"),
            (4, mostly_bb),
        ],
        True,
    )
    rows = rows_of(docs.withColumn("text", model.identify("text")).orderBy("doc_id"))
    assert [row["text"]["closest"] for row in rows] == [
        "aa",
        "aa",
        "und",
        "und",
        "und",
        "bb",
    ]
    assert list(rows[2]["text"].values()) == ["und", "und", True, 0, None]
    assert_extra_columns_preserved(rows)
    assert rows_of(make_documents_df(spark, []).select(model.identify("text"))) == []


def test_fit_on_bounded_sample_retains_every_language(training, model):
    sampled_model = fit_languages(training, max_bytes=6000)
    texts = pa.array([generate_text(5, -1, language) for language in SYLLABLES])
    assert sampled_model.identify_block(texts).field("closest").to_pylist() == list(
        SYLLABLES
    )
    assert (
        sampled_model.cross_entropies(texts)[0].diagonal()
        > model.cross_entropies(texts)[0].diagonal()
    ).all()


def test_fit_and_predict_match_reference_and_break_ties_alphabetically(spark):
    train_texts = {
        "twin": generate_text(4, 0),
        "aa": generate_text(4, 0),
        "bb": generate_text(4, 0, "bb"),
    }
    fitted = fit_languages(
        make_documents_df(
            spark, [(None, text, lang) for lang, text in train_texts.items()]
        )
    )
    for text in (generate_text(1, 7), generate_text(1, 7, "bb")):
        entropies = {
            lang: np.mean(
                [
                    -math.log2(
                        reference_probability(
                            Counter(reference_ngrams(train_text)), ngram
                        )
                    )
                    for ngram in reference_ngrams(text)
                ]
            )
            for lang, train_text in sorted(train_texts.items())
        }
        (prediction,) = fitted.identify_block(pa.array([text])).to_pylist()
        assert prediction["closest"] == min(entropies, key=entropies.get) != "twin"
        assert prediction["cross_entropy"] == pytest.approx(
            min(entropies.values()), abs=1e-4
        )


@pytest.mark.parametrize("part_bytes", [4, 9, 50])
def test_chunking_preserves_ngram_count_and_cross_entropy(model, part_bytes):
    text = f"... {generate_text(2, 0, 'cc').replace(' ', '')} {'1234 ' * 30}{generate_text(2, 1, 'bb')}x"
    entropies, lengths = model.cross_entropies(pa.array([text, ""]))
    chunked_entropies, chunked_lengths = model.cross_entropies(
        pa.array([text]), part_bytes
    )
    assert chunked_lengths[0] == lengths[0] and chunked_entropies[0] == pytest.approx(
        entropies[0], rel=1e-12
    )


def test_empty_training_set_predicts_undetermined(spark):
    predictions = fit_languages(make_documents_df(spark, [])).identify_block(
        pa.array(["some words"])
    )
    assert predictions.field("closest").to_pylist() == ["und"]


def test_language_is_trained_on_full_text_regardless_of_language_count(spark):
    long_text = "kalo mi " * 150_000
    other_rows = [(None, "qx", f"l{i}") for i in range(127)]
    fitted = fit_languages(
        make_documents_df(spark, [(1, "zu", "aa"), (2, long_text, "aa"), *other_rows])
    )
    ngrams, counts = np.unique(
        extract_char_ngrams(fitted.symbols, pa.array(["zu", long_text]))[0],
        return_counts=True,
    )
    assert fitted.models["aa"].bits(ngrams) == pytest.approx(
        KneserNey(ngrams, counts).bits(ngrams)
    )
