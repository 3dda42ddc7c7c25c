import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_extra_columns_preserved, make_documents_df
from tests.support import rows_of, to_sorted_tuples
from tocsin.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_sources,
    plan_mix,
    with_source_targets,
)


def generate_corpus():
    rng = random.Random(0)
    sources = ["Z"] * 12 + ["a"] * 900 + ["b"] * 300 + ["é"] * 400 + [None] * 200
    rows = [
        (doc_id, "w\t" * int(rng.lognormvariate(3, 1)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        (None, None, None, "a"),
        (None, "", None, "only blanks"),
        (-1, "w " * 20_000, None, "a"),
    ]
    return rows + edge_cases + [(-2, "the same row", None, "b")] * 300


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


@pytest.fixture(scope="module")
def docs(spark):
    return make_documents_df(spark, generate_corpus(), clashing=True)


@pytest.fixture(scope="module")
def plan(docs):
    uniform_draw = (
        F.pmod(F.xxhash64(F.lit(0), "doc_id", "text"), F.lit(2**52)) + 0.5
    ) / 2**52
    return rows_of(
        plan_mix(docs, cyclic_weights(docs, [5, 2, 1])).withColumn("draw", uniform_draw)
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(docs):
    weights = dict(to_sorted_tuples(cyclic_weights(docs, [5, 2, 1])))
    assert weights == {"Z": 5, "a": 2, "b": 1, "only blanks": 5, "é": 2, None: 1}


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    rows = [
        ("a", 10, 5.0),
        ("b", 150, 2.0),
        ("c", 800, 1.0),
        ("d", 0, 5.0),
        ("e", 40, 0.0),
    ]
    sources_df = spark.createDataFrame(
        rows, "source string, source_size long, weight double"
    )
    targets = dict(
        to_sorted_tuples(
            with_source_targets(sources_df, share=1, max_copies=3), "source", "target"
        )
    )
    assert targets == {"a": 30, "b": 450, "c": 520, "d": 0, "e": 0}


def test_every_source_is_within_tolerance_of_target(plan):
    assert len(plan) == len(generate_corpus())
    assert all(
        row["size"] == len((row["text"] or "").split()) and 0 <= row["copies"] <= 3
        for row in plan
    )
    for rows in group_rows(plan, lambda row: row["source"]).values():
        assert {row["source_size"] for row in rows} == {
            sum(row["size"] for row in rows)
        }
        assert sum(row["size"] * row["copies"] for row in rows) == pytest.approx(
            rows[0]["target"], rel=0.02
        )
    assert_extra_columns_preserved(plan, "size")


def test_lowest_pareto_ranks_in_each_size_band_get_an_extra_copy(plan):
    nonempty_rows = [row for row in plan if row["size"]]
    for rows in group_rows(
        nonempty_rows,
        lambda row: (row["source"], math.floor(4 * math.log2(row["size"]))),
    ).values():
        base_copies = rows[0]["target"] // rows[0]["source_size"]
        sample_size = sum(row["copies"] - base_copies for row in rows)
        total_words = sum(row["size"] for row in rows)
        ranks = {0: [math.inf], 1: [0]}
        for row in rows if sample_size else []:
            inclusion_prob = min(1, sample_size * row["size"] / total_words)
            ranks[row["copies"] - base_copies].append(
                row["draw"] / (1 - row["draw"]) * (1 - inclusion_prob) / inclusion_prob
            )
        assert max(ranks[1]) <= min(ranks[0])


def test_sample_sizes_depend_only_on_document_sizes_and_target(plan):
    for rows in group_rows(
        [row for row in plan if row["size"]], lambda row: row["source"]
    ).values():
        base_copies, fraction = divmod(
            rows[0]["target"] / sum(row["size"] for row in rows), 1
        )
        word_budget = 0
        for _, band in sorted(
            group_rows(
                rows, lambda row: -math.floor(4 * math.log2(row["size"]))
            ).items()
        ):
            sizes = [row["size"] for row in band]
            word_budget = word_budget + fraction * sum(sizes)
            expected_doc_size = sum(size**2 for size in sizes) / sum(sizes)
            sample_size = min(
                len(sizes), max(0, math.floor(word_budget / expected_doc_size + 0.5))
            )
            assert sum(row["copies"] - base_copies for row in band) == sample_size
            word_budget -= sample_size * expected_doc_size


@pytest.mark.parametrize(
    "rows, expected", [([], []), ([(1, "w " * 3_000_000)], [(3_000_000, 1)])]
)
def test_plan_handles_empty_table_and_very_long_text(spark, rows, expected):
    docs = make_documents_df(spark, rows)
    assert (
        to_sorted_tuples(plan_mix(docs, cyclic_weights(docs, [1])), "size", "copies")
        == expected
    )


def test_mix_matches_plan_regardless_of_partitioning(docs, plan):
    mixed_df = mix_sources(docs.repartition(7), cyclic_weights(docs, [5, 2, 1]))
    rows = rows_of(mixed_df)
    planned_counts = Counter(
        (row["doc_id"], row["text"]) for row in plan for _ in range(row["copies"])
    )
    assert (
        Counter((row["doc_id"], row["text"]) for row in rows) == planned_counts
        and mixed_df.columns == docs.columns
    )
    assert_extra_columns_preserved(rows)


def test_excludes_source_without_weight(spark):
    docs = make_documents_df(
        spark, [(doc_id, "a b", None, "ab"[doc_id % 2]) for doc_id in range(40)]
    )
    weights_df = spark.createDataFrame(
        [("a", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    assert (
        to_sorted_tuples(mix_sources(docs, weights_df, MixConfig(share=0.25)), "source")
        == [("a",)] * 10
    )
