import hashlib
import itertools
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import ts_at, make_df, make_log_line, rows_of, to_sorted_tuples
from tocsin.functions.signatures import get_shape_columns
from tocsin.operators import dictionary, templates
from tocsin.operators.baselines import trace_baselines
from tocsin.operators.dictionary import build_dictionary, merge_templates
from tocsin.operators.log_lines import clean_lines, with_run_end
from tocsin.operators.templates import label_lines


def labels(spark, messages, **options):
    lines_df = with_run_end(
        clean_lines(
            make_df(
                spark,
                "log_lines",
                [make_log_line(n, message) for n, message in enumerate(messages)],
            )
        )
    )
    return [
        template
        for _, template in to_sorted_tuples(
            label_lines(lines_df, **options), "ts_ns", "template"
        )
    ]


def test_line_keeps_its_point_in_time_template(spark):
    cases = [
        ("user ann in from web", "user ann in from web"),
        ("user a b c d", "user a b c d"),
        ("user bob in from web", "user <*> in from web"),
        ("user bob out from web", "user <*> <*> from web"),
        (" ", "<empty>"),
        ("user ann in from web", "user <*> <*> from web"),
    ]
    assert labels(spark, [message for message, _ in cases]) == [
        template for _, template in cases
    ]


@pytest.mark.parametrize("limit", [2, 1000])
def test_line_rejected_by_full_bucket_can_match_later(spark, max_group_rows, limit):
    max_group_rows(limit)
    messages = ["k a b c d", "k w x y z", "k a b c e", "k w x y z", "k a b c d"]
    assert labels(spark, messages, capacity=1) == [
        "k a b c d",
        "k w x y z",
        "k a b c <*>",
        *["k <*> <*> <*> <*>"] * 2,
    ]


def test_multi_pass_labeling_of_skewed_buckets_matches_single_pass(
    spark, max_group_rows, monkeypatch
):
    rng = random.Random(2)
    messages = [
        " ".join(
            [rng.choice("pq"), *rng.choices([*"abcdefgh", "<*>"], k=rng.choice([1, 7]))]
        )
        for _ in range(120)
    ]
    single_pass_labels = labels(spark, messages, capacity=3)
    max_group_rows(10)
    monkeypatch.setattr(templates, "_SUSPECTS_PER_PASS", 4)
    assert labels(spark, messages, capacity=3) == single_pass_labels


def test_repeated_lines_and_uniform_buckets_skip_python_udf(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    class CountingBucket(templates._Bucket):
        def label(self, line):
            call_count.add(1)
            return super().label(line)

    monkeypatch.setattr(templates, "_Bucket", CountingBucket)
    messages = (
        [f"took {n} ms" for n in range(100)]
        + ["user ann in"] * 90
        + ["user bob in"] * 90
    )
    assert (
        labels(spark, messages)
        == ["took <NUM> ms"] * 100 + ["user ann in"] * 90 + ["user <*> in"] * 90
    )
    assert call_count.value == 2


def test_buckets_can_span_arrow_batches(spark):
    rng = random.Random(1)
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    phrases = (
        " ".join([rng.choice("pqrstuvw"), *rng.choices("ab", k=rng.choice([0, 4]))])
        for _ in range(70)
    )
    messages = [phrase for phrase in phrases for _ in range(rng.randint(1, 5))]
    single_batch_labels = labels(spark, messages)
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "3")
    try:
        assert labels(spark, messages) == single_batch_labels
    finally:
        spark.conf.set(conf_key, original_value)


def reference_merge_templates(signatures):
    """Map each signature to its template by merging groups pairwise until no mergeable pair remains."""
    groups = [(signature.split(" "), [signature]) for signature in set(signatures)]

    def can_merge(a, b):
        match_count = sum(x == y or "<*>" in (x, y) for x, y in zip(a, b))
        return len(a) == len(b) and a[0] == b[0] and 5 * match_count >= 2 * len(a)

    while pair := next(
        (
            pair
            for pair in itertools.combinations(groups, 2)
            if can_merge(pair[0][0], pair[1][0])
        ),
        None,
    ):
        (a, a_members), (b, b_members) = pair
        groups = [
            ([x if x == y else "<*>" for x, y in zip(a, b)], a_members + b_members),
            *(group for group in groups if group not in pair),
        ]
    return {
        signature: " ".join(tokens)
        for tokens, members in groups
        for signature in members
    }


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(0, 2**32), st.integers(1, 12), st.integers(2, 25))
def test_bulk_merge_matches_pairwise_merge(seed, width, vocab_size):
    rng = random.Random(seed)
    vocabulary = ["<*>", *map(str, range(vocab_size))]
    signatures = [
        " ".join([rng.choice("ab"), *rng.choices(vocabulary, k=width - 1)])
        for _ in range(rng.randrange(14))
    ]
    assert dict(
        zip(signatures, merge_templates(signatures))
    ) == reference_merge_templates(signatures)


@pytest.mark.parametrize("screened_tokens", [1, 2000, 1 << 23])
@pytest.mark.parametrize("width, words", [(12, 16), (300, 3)])
def test_batched_seed_screening_finds_all_merges(
    monkeypatch, screened_tokens, width, words
):
    monkeypatch.setattr(dictionary, "_SCREENED_TOKENS", screened_tokens)
    for rng in map(random.Random, range(20)):
        signatures = [
            " ".join(["a", *map(str, rng.choices(range(words), k=width - 1))])
            for _ in range(16)
        ]
        assert dict(
            zip(signatures, merge_templates(signatures))
        ) == reference_merge_templates(signatures)


def assert_matches_reference_dictionary(rows, counts):
    expected = reference_merge_templates(counts)
    totals = Counter()
    for signature, template in expected.items():
        totals[template] += counts[signature]
    assert rows == sorted(
        (
            signature,
            counts[signature],
            hashlib.md5(template.encode()).hexdigest()[:8],
            template,
            totals[template],
        )
        for signature, template in expected.items()
    )


def test_finds_all_merges_when_shape_spans_multiple_blocks(spark, max_group_rows):
    max_group_rows(6)
    dissimilar = [
        ["dump", *(f"t{row}_{position}" for position in range(11))] for row in range(40)
    ]
    near_duplicates = [[*tokens[:-1], "end"] for tokens in dissimilar[:6]]
    # This row only meets the similarity threshold after the first row has merged with its near-duplicate.
    transitive_match = [
        [*dissimilar[0][:4], *(f"u{position}" for position in range(8))]
    ]
    counts = {
        " ".join(tokens): 2
        for tokens in dissimilar + near_duplicates + transitive_match
    }
    signatures_df = make_df(
        spark,
        "signature string, line_count bigint",
        [{"signature": s, "line_count": 2} for s in counts],
    )
    assert_matches_reference_dictionary(
        to_sorted_tuples(build_dictionary(signatures_df.repartition(7))), counts
    )


def test_exhaustive_blocking_covers_all_mergeable_pairs_without_cross_join(spark):
    rng = random.Random(5)

    def generate_templates(first_token, vocab_size, count):
        return [
            [first_token, *map(str, rng.choices(range(vocab_size), k=9))]
            for _ in range(count)
        ]

    rows = generate_templates("rare", 100_000, 300) + generate_templates(
        "common", 5, 60
    )
    rows += [
        [
            "rare",
            *(token if rng.random() < 0.4 else str(rng.random()) for token in row[1:]),
        ]
        for row in rows[:60]
    ]
    rows += [[*row[:2], "<*>", "<*>", *"abcdef"] for row in rows[100:102]]
    templates_df = make_df(
        spark, "template string", [{"template": " ".join(row)} for row in rows]
    ).distinct()
    pools_df = dictionary._build_candidate_pools(
        templates_df.withColumns(get_shape_columns("template")), limit=5, similarity=0.4
    )
    blocks = defaultdict(set)
    for row in dictionary._build_exhaustive_blocks(pools_df, limit=5).collect():
        blocks[row.template].add(row.block)

    for a, b in itertools.combinations(rows, 2):
        if a[0] == b[0] and sum(x == y or "<*>" in (x, y) for x, y in zip(a, b)) >= 4:
            assert blocks[" ".join(a)] & blocks[" ".join(b)]
    assert sum(
        len(block_ids)
        for template, block_ids in blocks.items()
        if template.startswith("rare")
    ) < 4 * len(rows)


def generate_common_token_dumps(count):
    """Return 30-token rows (2 fixed, 28 drawn from 16 values) and row pairs exactly at the similarity threshold."""
    rng = random.Random(count)
    values = [f"v{letter}" for letter in "abcdefghijklmnop"]
    rows = [["dump", "of", *rng.choices(values, k=28)] for _ in range(count)]
    pairs = []
    for row in rows[:100]:
        matching_positions = {0, 1, *rng.sample(range(2, 30), 10)}
        pairs.append(
            (
                row,
                [
                    (
                        token
                        if i in matching_positions
                        else values[values.index(token) - 1]
                    )
                    for i, token in enumerate(row)
                ],
            )
        )
    return rows + [variant for _, variant in pairs], pairs


@pytest.mark.parametrize(
    "sizes, wildcards", [([2], 0), ([3], 0), ([4], 0), ([2, 3], 1)]
)
def test_shape_with_only_common_tokens_is_pooled_by_token_combinations(
    spark, monkeypatch, sizes, wildcards
):
    monkeypatch.setattr(dictionary, "_COMBINATION_SIZES", sizes)
    rows, pairs = generate_common_token_dumps(1200)
    for left, right in pairs * wildcards:
        first, second = [i for i in range(2, 30) if left[i] == right[i]][:2]
        left[first] = right[second] = "<*>"
    templates_df = make_df(
        spark, "template string", [{"template": " ".join(row)} for row in rows]
    )
    pools_df = dictionary._build_candidate_pools(
        templates_df.withColumns(get_shape_columns("template")),
        limit=10,
        similarity=0.4,
    )
    pools = defaultdict(set)
    for template, pool in to_sorted_tuples(
        pools_df.filter("seeks"), "template", "pool"
    ):
        pools[template].add(pool)

    assert all(pools[" ".join(left)] & pools[" ".join(right)] for left, right in pairs)
    pool_sizes = Counter(itertools.chain(*pools.values()))
    assert sum(size * (size - 1) for size in pool_sizes.values()) < len(rows) ** 2 / 6


def test_combination_pooling_matches_single_block_dictionary(spark, max_group_rows):
    rng = random.Random(8)
    values = [f"v{number}" for number in range(40)]
    rows = [["dump", *rng.choices(values, k=39)] for _ in range(400)]
    rows += [[*row[:i], "other", *row[i + 1 :]] for i, row in enumerate(rows[:20], 1)]
    signatures = [" ".join(row) for row in rows]
    max_group_rows(10)
    signatures_df = make_df(
        spark,
        "signature string, line_count bigint",
        [{"signature": s, "line_count": 1} for s in signatures],
    )
    actual = to_sorted_tuples(
        build_dictionary(signatures_df.repartition(7)), "signature", "template"
    )
    assert actual == sorted(zip(signatures, merge_templates(signatures)))
    assert len({template for _, template in actual}) == 400


def test_baseline_outcomes_at_boundary_values(spark):
    history = {
        "rare": [(0, 2, "learned"), (300, 10, "normal"), (600, 11, "spike")],
        "busy": [
            (0, 50, "new_template"),
            (1799, 900, "cooldown"),
            (1800, 150, "normal"),
            (2100, 211, "spike"),
        ],
    }
    rows = [
        {"pattern": name, "run_end": ts_at(time), "line_count": count}
        for name, runs in history.items()
        for time, count, _ in runs
    ]
    trace = rows_of(
        trace_baselines(
            make_df(
                spark, "pattern string, run_end timestamp, line_count bigint", rows
            ),
            ["pattern"],
        )
    )
    outcomes = {(row["pattern"], row["run_end"]): row["outcome"] for row in trace}
    assert outcomes == {
        (name, ts_at(time)): outcome
        for name, runs in history.items()
        for time, _, outcome in runs
    }
    assert [
        row["avg_after"] for row in trace if row["pattern"] == "busy"
    ] == pytest.approx([50, 50, 70, 98.2])
