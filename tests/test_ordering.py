import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tests.support import make_df, to_sorted_tuples
from tocsin.operators.ordering import (
    as_of_join_latest,
    with_row_numbers,
    scan_in_order,
    top_n_per_group,
)
from tocsin.operators.skew import (
    replicate_to_slices,
    salt_into_slices,
    split_skewed_groups,
)


def test_salting_distributes_identical_rows_of_skewed_group_evenly(spark):
    split = split_skewed_groups(
        spark.range(3000).selectExpr("if(id < 1000, -1, id) as key"), ["key"], limit=500
    )
    slice_counts = Counter(to_sorted_tuples(salt_into_slices(split.heavy), "slice"))
    assert len(slice_counts) == 10 and max(slice_counts.values()) < 150
    assert (split.light.count(), split.union().count()) == (2000, 3000)


def test_replicates_each_row_once_per_slice(spark):
    replicated_df = replicate_to_slices(
        make_df(spark, "slices int", [{"slices": count} for count in (1, 1000, 2001)])
    )
    assert to_sorted_tuples(replicated_df) == [
        (count, index) for count in (1, 1000, 2001) for index in range(count)
    ]


def test_two_stage_top_n_matches_full_sort(spark):
    df = spark.range(1000, numPartitions=9).selectExpr("id % 2 as key", "id")
    expected = [
        (key, 998 + key - 2 * index, index + 1) for key in (0, 1) for index in range(20)
    ]
    assert to_sorted_tuples(top_n_per_group(df, ["key"], [F.desc("id")], 20)) == sorted(
        expected
    )


def test_bucketed_row_numbers_match_single_window(spark):
    df = spark.range(500).selectExpr("id % 2 as key", "id")
    numbered_df = with_row_numbers(df, ["key"], F.expr("id div 37"), ["id"])
    assert to_sorted_tuples(numbered_df, "id", "place", "group_size") == [
        (n, n // 2 + 1, 250) for n in range(500)
    ]


def test_as_of_join_matches_range_join(spark):
    rng = random.Random(5)
    rows = [
        {
            "key": rng.randrange(2),
            "time": rng.randrange(-40, 40),
            "tie": rng.randrange(3),
        }
        for _ in range(150)
    ]
    probes = [
        {
            "key": rng.randrange(3),
            "id": n,
            "as_of": rng.randrange(-50, 50),
            "wanted": rng.randint(1, 9),
        }
        for n in range(60)
    ]
    expected = []
    for probe in probes:
        candidates = sorted(
            (-row["time"], row["tie"])
            for row in rows
            if row["key"] == probe["key"] and row["time"] <= probe["as_of"]
        )
        expected += [
            (probe["id"], row_number, -time, tiebreaker)
            for row_number, (time, tiebreaker) in enumerate(
                candidates[: probe["wanted"]], start=1
            )
        ]
    joined_df = as_of_join_latest(
        make_df(spark, "key int, id int, as_of bigint, wanted int", probes),
        make_df(spark, "key int, time bigint, tie int", rows),
        ["key"],
        "time",
        7,
        ["tie"],
    )
    assert to_sorted_tuples(joined_df, "id", "place", "time", "tie") == sorted(expected)


def test_scan_keeps_state_across_arrow_batches_and_resets_per_group(spark):
    def make_running_total():
        total = 0

        def add(value):
            nonlocal total
            total += value
            return (total,)

        return add

    df = (
        spark.range(50_000).selectExpr("id % 2 as key", "id", "1 as one").repartition(5)
    )
    scanned_df = scan_in_order(
        df, ["key"], ["id"], ["one"], "total bigint", make_running_total
    )
    assert scanned_df.filter("total = id div 2 + 1").count() == 50_000


def test_scan_udf_receives_all_rows_but_only_input_columns(spark, capsys):
    def make_counter():
        seen = []
        return lambda value: (seen.append(value) or len(seen),)

    df = spark.range(6).selectExpr("id % 2 as key", "id", "repeat('x', id) as text")
    scanned_df = scan_in_order(
        df, ["key"], ["id"], ["id"], "place int", make_counter
    ).filter("id > 3")
    assert to_sorted_tuples(scanned_df) == [(0, 4, "xxxx", 3), (1, 5, "xxxxx", 3)]
    scanned_df.explain()
    udf_calls = re.findall(r"scan\((.*?)\)", capsys.readouterr().out)
    assert udf_calls and not any("text" in arguments for arguments in udf_calls)
