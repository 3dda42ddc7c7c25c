from collections import Counter

from tests.support import rows_of, run_named_sql, to_sorted_tuples
from tocsin.operators.sketches import (
    estimate_distinct_sources,
    estimate_frequent_errors,
)
from tocsin.plans import log_views, metric_checks


def test_distinct_estimates_are_exact_at_low_cardinality(spark, awkward_data):
    lines = run_named_sql("timed_lines", awkward_data)
    expected = []
    for group_key in {(row["site"], row["hour_start"]) for row in lines}:
        rows = [row for row in lines if (row["site"], row["hour_start"]) == group_key]
        expected.append(
            (
                *group_key,
                len(rows),
                len({(row["host"], row["container"]) for row in rows}),
                len({row["message"] for row in rows}),
            )
        )
    assert to_sorted_tuples(
        log_views.approx_distinct_sources(spark, awkward_data)
    ) == sorted(expected)


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    lines_df = spark.range(200_000).selectExpr(
        "'s' as site",
        "0 as hour_start",
        "'h' as host",
        "string(id % 20000) as container",
        "string(id) as message",
    )
    [(container_count, message_count)] = baseline = to_sorted_tuples(
        estimate_distinct_sources(lines_df.coalesce(1)), "containers", "messages"
    )
    assert (
        abs(container_count / 20_000 - 1) < 0.03
        and abs(message_count / 200_000 - 1) < 0.03
    )
    assert (
        to_sorted_tuples(
            estimate_distinct_sources(lines_df.union(lines_df).repartition(7)),
            "containers",
            "messages",
        )
        == baseline
    )


def assert_within_bounds(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        message for message, count in exact_counts.items() if count >= 0.005 * total
    } <= {row["message"] for row in estimates}
    for row in estimates:
        assert (
            row["severe_lines"] == total
            and exact_counts[row["message"]] >= 0.004 * total
        )
        assert abs(row["line_count"] - exact_counts[row["message"]]) <= 0.001 * total


def test_frequent_errors_are_within_bounds_on_stored_tables(spark, small_data):
    exact_counts = Counter(
        row["message"]
        for row in run_named_sql("log_severity", small_data)
        if row["severity_score"] >= 3
    )
    assert_within_bounds(
        rows_of(log_views.approx_top_errors(spark, small_data)), exact_counts
    )


def test_frequent_errors_are_within_bounds_beyond_sketch_capacity(spark):
    message_expr = "if(id % 200 = 0, 'just enough', if(id % 260 = 1, 'too rare', string(id))) as message"
    lines_df = spark.range(300_000).selectExpr(message_expr, "3 as severity_score")
    assert_within_bounds(
        rows_of(estimate_frequent_errors(lines_df)),
        Counter(lines_df.toArrow()["message"].to_pylist()),
    )


def test_approx_cutoff_is_within_one_rank_of_95th_percentile(spark, small_data):
    scored_rows = [
        row
        for row in run_named_sql("metric_zscores", small_data)
        if row["z"] is not None
    ]
    cutoffs = rows_of(metric_checks.approx_contamination_cutoffs(spark, small_data))
    assert {row["metric_id"] for row in cutoffs} == {
        row["metric_id"] for row in scored_rows
    }
    for check in cutoffs:
        rows = [row for row in scored_rows if row["metric_id"] == check["metric_id"]]
        assert (check["scored"], check["above_three"]) == (
            len(rows),
            sum(row["is_outlier"] for row in rows),
        )
        assert (
            abs(
                sum(abs(row["z"]) <= check["cutoff"] * (1 + 1e-9) for row in rows)
                - 0.95 * len(rows)
            )
            <= 1
        )
