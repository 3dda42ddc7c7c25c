import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, words
from tests.support import make_df, to_sorted_tuples
from tocsin.llm import spelling
from tocsin.llm.spelling import (
    GramIndexConfig,
    count_words,
    group_variants,
    extract_letter_runs,
)
from tocsin.llm.variable_grams import GramDictionary

COLLIDING_COLUMNS = (
    "list length low high head tail grams affected root form salt".split()
)


def is_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        left != right
        and longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def brute_force_variants(counts):
    neighbors = {
        word: sorted(
            (-n, other) for other, n in counts.items() if is_one_edit_apart(word, other)
        )
        for word in counts
    }
    corrections = {
        word: candidates[0][1]
        for word, candidates in neighbors.items()
        if candidates and -candidates[0][0] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    rows = ((word, corrections.get(word), n) for word, n in counts.items())
    return sorted(
        (
            word,
            correction,
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(correction),
        )
        for word, correction, n in rows
    )


def run_group_variants(spark, rows, index_config=GramIndexConfig()):
    schema = ", ".join(
        ["word string, n bigint", *(f"{name} string" for name in COLLIDING_COLUMNS)]
    )
    return to_sorted_tuples(
        group_variants(
            make_df(spark, schema, [{"word": word, "n": n} for word, n in rows]),
            index_config,
        )
    )


def test_group_variants_resolves_roots_ties_and_edge_cases(spark):
    long_word = "".join(words(5000, 0))
    counts = {
        "horse": 40,
        "house": 40,
        "hoose": 20,
        "hose": 21,
        "choose": 9,
        "chooses": 4,
        "chooser": 2,
        "alone": 3,
    }
    counts |= {
        "a": 1,
        "b": 2,
        "ab": 4,
        "😀😀x": 1,
        "😀x": 9,
        "a\0\nb": 1,
        "a\0b": 1,
        long_word: 6,
        long_word[:999] + long_word[1000:]: 3,
    }
    rows = [
        *counts.items(),
        ("alone", 4),
        (None, 5),
        ("", 5),
        ("hoarse", None),
        ("mouse", 0),
    ]
    actual = run_group_variants(spark, rows, GramIndexConfig(least_uses=1))
    assert actual == brute_force_variants(counts | {"alone": 7})
    assert ("chooser", "choose", "horse", 2, 2, 9) in actual and (
        "hose",
        None,
        "hose",
        21,
        3,
        None,
    ) in actual
    assert run_group_variants(spark, []) == []


@pytest.mark.parametrize(
    "index",
    [GramIndexConfig(), GramIndexConfig(least_uses=2, max_grams=60, list_limit=12)],
)
def test_group_variants_matches_brute_force_with_bounded_posting_lists(
    spark, monkeypatch, index
):
    original_near_pairs = spelling._near_pairs
    limit = index.list_limit

    def checked_near_pairs(posting_lists, length):
        assert posting_lists["members"].value_lengths().to_numpy().max() <= limit
        return original_near_pairs(posting_lists, length)

    monkeypatch.setattr(spelling, "_near_pairs", checked_near_pairs)
    rng = random.Random(0)
    stems = ["".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(900)]
    vocabulary = {*stems, *(f"inter{stem}ation" for stem in stems), *words(500, 1)}
    counts = {word: 2 ** rng.randrange(12) for word in sorted(vocabulary)}
    assert run_group_variants(spark, counts.items(), index) == brute_force_variants(
        counts
    )


@settings(deadline=None, max_examples=300)
@given(
    st.text("ab", min_size=3, max_size=12),
    st.lists(st.text("ab", min_size=3, max_size=6)),
    st.integers(1, 6),
)
def test_grams_affected_by_single_edit_stay_within_bound(
    word, frequent_grams, max_gram_length
):
    substrings = {
        gram[start:end]
        for gram in frequent_grams
        for end in range(len(gram) + 1)
        for start in range(end - 2)
    }
    dictionary = GramDictionary(substrings)

    def decompose(text):
        decomposition = dictionary.decompose(
            np.array([list(map(ord, text))]), max_gram_length
        )
        return (
            Counter(decomposition.hashes[decomposition.kept].tolist()),
            decomposition.affected[0],
        )

    original_grams, bound = decompose(word)
    variants = {
        word[:i] + inserted + word[i + num_deleted :]
        for i in range(len(word) + 1)
        for inserted in ("", *"ab")
        for num_deleted in (0, 1)
    }
    assert all(
        (original_grams - decompose(variant)[0]).total() <= bound
        for variant in variants
    )


def test_decompose_extends_frequent_grams_and_drops_subsumed_grams():
    decomposition = GramDictionary(["tio", "ion", "tion"]).decompose(
        np.array([list(map(ord, "nations"))]), 6
    )
    grams = [
        "nations"[start : start + length]
        for start, length in enumerate(decomposition.lengths[0])
        if decomposition.kept[0, start]
    ]
    assert grams == ["na", "at", "tion", "ns"]


def test_counts_words_without_truncating_text(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "Grüße, GRÜßE! grüße4grüße tiny tiny tiny"),
        (3, "x " * 10**6 + "final " * 3),
    ]
    occurrences_df = make_documents_df(spark, rows, clashing=True).withColumn(
        "word", F.explode(extract_letter_runs("text"))
    )
    assert to_sorted_tuples(count_words(occurrences_df)) == [("final", 3), ("grüße", 3)]
