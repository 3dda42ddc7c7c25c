import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import rows_of
from tocsin.llm import set_comparison
from tocsin.llm.arrays import lengths_to_offsets
from tocsin.llm.chosen_path import ChosenPath, compute_minhashes
from tocsin.llm.near_copies import drop_near_duplicates, jaccard_join
from tocsin.llm.set_comparison import SetComparison, build_ngram_sets


def numbered_words(start, stop):
    return " ".join(f"w{i}" for i in range(start, stop))


def brute_force_clusters(rows):
    """Compare all pairs and return a Counter of each row's (doc_id, class_id, class_size, links)."""
    tokenized = [(text or "").split() for _, text in rows]
    ngram_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}
        for words in tokenized
    ]
    link_counts = [0] * len(rows)
    clusters = [{row_index} for row_index in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(ngram_sets[left] & ngram_sets[right])
        if overlap and 5 * overlap >= 4 * (
            len(ngram_sets[left]) + len(ngram_sets[right]) - overlap
        ):
            link_counts[left] += 1
            link_counts[right] += 1
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    cluster_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        zip(
            [doc_id for doc_id, _ in rows], cluster_ids, map(len, clusters), link_counts
        )
    )


def assert_matches_brute_force(actual, rows):
    assignments = Counter(
        (row["doc_id"], row["class_id"], row["class_size"], row["links"])
        for row in actual
    )
    assert assignments == brute_force_clusters(rows)
    assert sum(row["class_size"] for row in actual if row["kept"]) == len(rows)
    assert all(row["doc_id"] == row["class_id"] for row in actual if row["kept"])


def test_jaccard_join_matches_brute_force_on_edge_cases(spark):
    long_text = numbered_words(10_000, 210_000)
    rows = [
        *[(1, numbered_words(0, 44)), (2, numbered_words(0, 54))],
        *[(3, numbered_words(100, 143)), (4, numbered_words(100, 154))],
        *(
            (10 + step, numbered_words(1000 + 9 * step, 1104 + 9 * step))
            for step in random.Random(0).sample(range(6), 6)
        ),
        *[
            (20, None),
            (21, ""),
            (22, " \n"),
            (23, "two words"),
            (24, "two\twords "),
            (25, "Two words"),
        ],
        *[
            (30, long_text),
            (31, replace_random_words(long_text, 50, 0)),
            (32, numbered_words(10_000, 120_000)),
        ],
        *[
            (40, generate_text(9, 1)),
            (40, generate_text(9, 1)),
            (None, replace_random_words(generate_text(9, 1), 1, 0)),
            (None, "alone"),
            (40, "same id"),
        ],
    ]
    actual = rows_of(
        jaccard_join(make_documents_df(spark, rows, clashing=True)).drop("text")
    )
    assert_matches_brute_force(actual, rows)
    assert [
        row["links"] for doc_id in (1, 3) for row in actual if row["doc_id"] == doc_id
    ] == [1, 0]
    assert_extra_columns_preserved(actual, "kept", "links")


def test_skewed_groups_are_split_without_missing_or_duplicate_links(spark, monkeypatch):
    monkeypatch.setattr(set_comparison, "_CELL_SETS", 16)
    original = generate_text(25, "original")
    passage = generate_text(6, "passage")
    texts = [
        *(replace_random_words(original, 1 + seed % 4, seed) for seed in range(120)),
        *[original] * 150,
        *(f"{passage} {generate_text(6, seed)}" for seed in range(100)),
        *(
            replace_random_words(
                f"{passage} {generate_text(6, seed)}", 1 + seed % 3, seed
            )
            for seed in range(60)
        ),
    ]
    rows = list(enumerate(random.Random(0).sample(texts, len(texts))))
    assert_matches_brute_force(
        rows_of(
            jaccard_join(make_documents_df(spark, rows), ChosenPath(bucket_limit=60))
        ),
        rows,
    )


def test_deduplicates_large_group_without_comparing_all_tiles(spark, monkeypatch):
    tile_counts = []
    original_compare = SetComparison._compare

    def compare_spy(comparison, cells, tiles):
        tile_counts.append(tiles.distinct().count())
        return original_compare(comparison, cells, tiles)

    monkeypatch.setattr(set_comparison, "_CELL_SETS", 4)
    monkeypatch.setattr(SetComparison, "_compare", compare_spy)
    original = generate_text(25, "original")
    outliers = [replace_random_words(original, 4 + seed % 3, seed) for seed in range(7)]
    texts = [
        *outliers,
        *(replace_random_words(text, 1, -1) for text in outliers),
        *(replace_random_words(original, 1, seed) for seed in range(10, 400)),
    ]
    rows = list(enumerate(texts))
    deduplicated = rows_of(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id"
    )
    assert sorted(row["doc_id"] for row in deduplicated) == sorted(
        {assignment[1] for assignment in brute_force_clusters(rows)}
    )
    total_tiles = (len(rows) / 4) ** 2 / 2
    assert (
        1 < len(deduplicated)
        and len(tile_counts) == 2
        and sum(tile_counts) < total_tiles / 4
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(jaccard_join(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("members", [200, 400])
def test_dense_group_is_resolved_once_and_outlier_links_are_preserved(
    spark, monkeypatch, members
):
    stats = {}
    original_compare = SetComparison._compare

    def compare_spy(comparison, cells, tiles):
        stats.update(
            tiles=tiles.distinct().count(), candidates=comparison._groups.count()
        )
        return original_compare(comparison, cells, tiles)

    monkeypatch.setattr(set_comparison, "_CELL_SETS", 8)
    monkeypatch.setattr(SetComparison, "_compare", compare_spy)
    texts = [
        replace_random_words(generate_text(40, "original"), 1, seed)
        for seed in range(members)
    ]
    outliers = [
        replace_random_words(texts[seed], num_edits, -seed)
        for seed, num_edits in enumerate([6, 7, 7, 8, 20])
    ]
    rows = list(enumerate([*outliers, *texts, *texts[:3]]))
    actual = rows_of(
        jaccard_join(make_documents_df(spark, rows), ChosenPath(bucket_limit=60))
    )
    assert_matches_brute_force(actual, rows)
    assert any(0 < row["links"] < members / 2 for row in actual)
    assert stats["candidates"] < 3 * members and stats["tiles"] < 4 * members / 8


def test_minhash_collision_rate_matches_jaccard_similarity():
    texts = [
        numbered_words(start, start + length)
        for start in range(0, 30_000, 100)
        for length in (44, 54)
    ]
    ngram_sets = build_ngram_sets(pa.array(texts), 5)
    signatures, _ = compute_minhashes(
        np.concatenate(ngram_sets),
        lengths_to_offsets([len(ngrams) for ngrams in ngram_sets]),
    )
    collision_rates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert collision_rates.mean() == pytest.approx(0.8, abs=0.01)
    assert collision_rates.std() == pytest.approx(
        (0.8 * 0.2 / signatures.shape[1]) ** 0.5, rel=0.2
    )


def test_required_runs_increase_with_recall_and_depth():
    assert ChosenPath(recall=0.8).runs_needed(1) == 1
    assert (
        ChosenPath(recall=0.99).runs_needed(6)
        < ChosenPath().runs_needed(6)
        < ChosenPath().runs_needed(20)
    )
    with pytest.raises(ValueError):
        ChosenPath(recall=1)
