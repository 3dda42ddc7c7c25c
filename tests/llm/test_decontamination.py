import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    words,
)
from tests.support import make_df, rows_of
from tocsin.llm import decontamination
from tocsin.llm.arrays import lengths_to_offsets
from tocsin.llm.decontamination import BenchmarkWindows, decontaminate, search_shard
from tocsin.llm.fm_index import END_MARKER, FMIndex, WaveletTree
from tocsin.llm.tables import SCHEMAS

RESULT_COLUMNS = ("text", "n_words", "n_hit", "items")


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        SCHEMAS["benchmark"],
        [{"item_id": item_id, "text": text} for item_id, text in items],
    )


def split(text):
    return list(re.finditer(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_decontaminate(text, items, window):
    tokens = split(text)
    hit_positions = set()
    matched_ids = set()
    doc_words = [token[0] for token in tokens]
    for item_id, item in items:
        item_words = [token[0] for token in split(item)]
        size = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(doc_words)):
            if tuple(doc_words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    cleaned = bytearray((text or "").encode())
    for i in sorted(hit_positions, reverse=True):
        del cleaned[
            tokens[i].start() : (
                tokens[i + 1].start() if i + 1 in hit_positions else tokens[i].end()
            )
        ]
    return (
        text and cleaned.decode(),
        len(doc_words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
    )


def assert_matches_brute_force(spark, texts, items, window, **options):
    docs = make_documents_df(
        spark, [(i // 2 or None, text, str(i)) for i, text in enumerate(texts)], True
    )
    rows = rows_of(
        decontaminate(docs, make_benchmark_df(spark, items), window=window, **options)
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[int(row["lang"])]
        assert tuple(row[name] for name in RESULT_COLUMNS) == brute_force_decontaminate(
            text, items, window
        )
        removed_bytes = sum(
            span["stop"] - span["start"] for span in row["removed_spans"]
        )
        assert removed_bytes == len((text or "").encode()) - len(
            (row["text"] or "").encode()
        )
    assert_extra_columns_preserved(rows)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    question = " ".join(words(14, 1))
    other = " ".join(words(12, 2, "cc"))
    items = [
        (9, question),
        (9, question),
        (10, question[:-3]),
        (None, other),
        (2, "Été 42"),
        (3, None),
        (4, " - "),
    ]
    texts = [
        *[
            None,
            "",
            "?!",
            question,
            question,
            " ".join(question.split()[:9]),
            "ÉTÉ 42",
            "x_ÉTé\n42.",
            "Été",
            "42",
        ],
        f"{generate_text(2, 0)} {question.upper().replace(' ', ', ')} {other}. {generate_text(1, 1)} {question}",
        f"{'long' * 25} " * 50_000 + question,
        "a" * 100_000,
    ]
    assert_matches_brute_force(spark, texts, items, 10)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_dense_matches_are_unaffected_by_sharding_and_block_size(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 500)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcde", k=rng.randrange(60))) for _ in range(80)] + [
        "a " * 700
    ]
    items = [
        (i % 25, " ".join(rng.choices("abcde", k=rng.randint(3, 9)))) for i in range(30)
    ]
    assert_matches_brute_force(
        spark, texts, [*items, (99, "a a a a a")], 4, block_bytes=block_bytes
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", max_size=40), min_size=1),
    st.lists(st.text("abc", max_size=25)),
    st.integers(1, 10),
)
def test_search_shard_matches_brute_force_for_any_window_size(texts, items, window):
    texts, items = [" ".join(text) for text in texts], [
        (str(i), " ".join(item)) for i, item in enumerate(items)
    ]
    texts += [item[2 * i :][: 2 * window] for i, (_, item) in enumerate(items)]
    block = pa.table(
        [pa.array([item[i] for item in items], pa.string()) for i in (0, 1)],
        ["item", "text"],
    )
    for text, result in zip(
        texts,
        search_shard(BenchmarkWindows.of(block, window), pa.array(texts)).to_pylist(),
    ):
        hit_count = sum(
            stop["word"] - start["word"]
            for start, stop in zip(result["starts"], result["stops"])
        )
        assert (
            result["words"],
            hit_count,
            result["items"],
        ) == brute_force_decontaminate(text, items, window)[1:]


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "a b")], 10)
    assert_matches_brute_force(spark, ["a b"], [], 10)


def test_texts_are_not_shuffled_and_are_searched_once(spark, capsys):
    decontaminate(
        make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [(1, "a")])
    ).filter("n_hit = 0").explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@given(st.lists(st.integers(0, 40), min_size=1, max_size=200))
def test_wavelet_tree_sorted_rank_matches_stable_sort(symbols):
    ranks = WaveletTree(np.array(symbols)).sorted_rank(np.arange(len(symbols)))
    assert (np.argsort(ranks) == np.argsort(symbols, kind="stable")).all()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=50), min_size=1, max_size=5),
    st.lists(
        st.lists(st.integers(0, 3), min_size=1, max_size=4), min_size=1, max_size=8
    ),
)
def test_fm_index_locates_every_occurrence(texts, patterns):
    sequence = [symbol for text in [*texts, [3]] for symbol in (*text, END_MARKER)]
    index = FMIndex(np.array(sequence))
    lengths = np.array(list(map(len, patterns)))
    for pattern, first, count in zip(
        patterns,
        *index.search(
            np.concatenate(patterns), lengths_to_offsets(lengths)[:-1], lengths
        ),
    ):
        expected = [
            i for i in range(len(sequence)) if sequence[i : i + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == (
            [] if END_MARKER in pattern else expected
        )
