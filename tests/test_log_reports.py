import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.plain_forest import reference_anomaly_scores
from tests.support import (
    assert_same_rows,
    ts_at,
    make_df,
    make_log_line,
    select_keys,
    rows_of,
    run_named_sql,
    to_sorted_tuples,
    write_tables,
)
from tocsin.functions.issues import ISSUE_PATTERNS, LEVEL_WORDS
from tocsin.jobs.log_reports import SCORED_LINES_CSV, get_latest_report_dir
from tocsin.operators.forest import ForestModel, score_groups
from tocsin.operators.log_anomalies import DETAILED_FEATURES, score_reports
from tocsin.operators.log_lines import clean_lines
from tocsin.operators.skew import split_skewed_groups
from tocsin.plans import log_reports
from tocsin.sinks.csv import read_csv
from tocsin.sources.tables import load

LINE_COLUMNS = ("host", "container", "ts_ns", "message")


def group_rows(rows, *keys):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def assert_anomaly_flags_match_scores(rows):
    cutoff = np.percentile([row["score"] for row in rows], 95)
    assert all(
        0 < row["score"] <= 1 and row["is_anomaly"] == (row["score"] > cutoff)
        for row in rows
    )
    assert sum(row["is_anomaly"] for row in rows) <= math.ceil(0.05 * len(rows))


def mean_score_error(rows, features):
    expected = reference_anomaly_scores(
        [tuple(row[name] for name in features) for row in rows], trees=150
    )
    return np.abs(np.array([row["score"] for row in rows]) - expected).mean()


@pytest.fixture(scope="module")
def scored(spark, awkward_data):
    """Return isolation forest scores joined to the rows of the `rated_lines` SQL query."""
    predictions = rows_of(log_reports.log_forest_scores(spark, awkward_data))
    columns = (
        *LINE_COLUMNS,
        "hour_start",
        "message_length",
        "burst_count",
        "msg_repeat_count",
    )
    assert_same_rows(
        select_keys(predictions, *columns),
        select_keys(run_named_sql("log_line_features", awkward_data), *columns),
    )
    by_line = group_rows(predictions, *LINE_COLUMNS)
    return [
        by_line[tuple(row[key] for key in LINE_COLUMNS)][0] | row
        for row in run_named_sql("rated_lines", awkward_data)
    ]


def test_anomalies_are_flagged_per_report(scored):
    reports = sorted(group_rows(scored, "host", "hour_start").values(), key=len)
    for rows in reports:
        assert_anomaly_flags_match_scores(rows)
        assert all(
            len({row["score"] for row in group}) == 1
            for group in group_rows(rows, *DETAILED_FEATURES).values()
        )
    assert mean_score_error(reports[-1], DETAILED_FEATURES) < 0.02


@pytest.mark.parametrize("limit", [100, 1_000_000])
def test_scores_are_independent_of_row_order_other_reports_and_salting(
    spark, awkward_data, scored, max_group_rows, limit
):
    max_group_rows(limit)
    two_hosts_df = clean_lines(load(spark, awkward_data, "log_lines")).filter(
        "host in ('h1', 'h2')"
    )
    lines_df = two_hosts_df.repartition(5).sortWithinPartitions("message")
    columns = (*LINE_COLUMNS, "score", "is_anomaly")
    assert_same_rows(
        rows_of(score_reports(lines_df), *columns),
        select_keys([row for row in scored if row["host"] in ("h1", "h2")], *columns),
    )


def test_group_exceeding_sample_pool_is_sampled_uniformly(spark):
    rng = random.Random(3)
    rows = [
        {"key": 1, "a": int(rng.expovariate(0.2)), "b": int(n > 57_000)}
        for n in range(60_000)
    ]
    split = split_skewed_groups(
        make_df(spark, "key int, a int, b int", rows), ["key"], limit=20_000
    )
    predictions = rows_of(score_groups(split, ["a", "b"]))
    assert (
        len(predictions) == len(rows)
        and mean_score_error(predictions, ["a", "b"]) < 0.02
    )
    assert_anomaly_flags_match_scores(predictions)


def test_report_exceeding_sample_pool_scores_identically_with_and_without_salting(
    spark, max_group_rows
):
    rng = random.Random(4)
    messages = (
        f"{rng.choice(['ok', 'error', 'timeout'])} {'x' * int(rng.expovariate(0.02))}"
        for _ in range(65_000)
    )
    rows = [
        make_log_line(rng.uniform(0, 3599), message, container=rng.choice("abc"))
        for message in messages
    ]
    lines_df = clean_lines(make_df(spark, "log_lines", rows))
    predictions = []
    for limit in (100_000, 20_000):
        max_group_rows(limit)
        predictions.append(
            to_sorted_tuples(
                score_reports(lines_df), *LINE_COLUMNS, "score", "is_anomaly"
            )
        )
    assert (
        predictions[0] == predictions[1]
        and len({prediction[-2] for prediction in predictions[0]}) > 10_000
    )


def expected_anomaly_sections(scored_rows):
    by_container, listing, hits = [], [], []
    for (host, hour, container), rows in group_rows(
        [row for row in scored_rows if row["is_anomaly"]],
        "host",
        "hour_start",
        "container",
    ).items():
        rows.sort(key=lambda row: (row["ts_ns"], row["message"], row["source"]))
        severities = ", ".join(sorted({row["severity"] for row in rows}))
        by_container.append(
            (host, hour, container, len(rows), severities, rows[0]["message"][:80])
        )
        for row_number, row in enumerate(rows, start=1):
            entry = f"[{row['severity'][:4]}] [{row['ts']:%Y-%m-%d %H:%M:%S}] [{row['source']}] {row['message'][:120]}"
            listing.append(
                (host, hour, container, row_number, len(rows), row["ts_ns"], entry)
            )
    for report_key, rows in group_rows(scored_rows, "host", "hour_start").items():
        for flag in ISSUE_PATTERNS:
            if count := sum(row[flag] for row in rows if row["is_anomaly"]):
                hits.append(
                    (
                        *report_key,
                        flag[3:].replace("_", " ").upper(),
                        count,
                        sum(row[flag] for row in rows),
                        "#" * min(count, 40),
                    )
                )
    return sorted(by_container), sorted(listing), sorted(hits)


def test_anomaly_sections_match_flagged_lines(spark, awkward_data, scored):
    by_container, listing, hits = expected_anomaly_sections(scored)
    assert (
        to_sorted_tuples(log_reports.anomalies_by_container(spark, awkward_data))
        == by_container
    )
    assert (
        to_sorted_tuples(log_reports.anomaly_line_listing(spark, awkward_data))
        == listing
    )
    assert (
        to_sorted_tuples(log_reports.anomaly_pattern_hits(spark, awkward_data)) == hits
    )


def test_detailed_job_writes_consistent_report(spark, awkward_data, scored, tmp_path):
    headers = to_sorted_tuples(
        log_reports.detailed_log_report_job(spark, awkward_data, output=str(tmp_path))
    )
    expected = []
    for report_key, rows in group_rows(scored, "host", "hour_start").items():
        anomaly_count = sum(row["is_anomaly"] for row in rows)
        timestamps = [row["ts"] for row in rows]
        expected.append(
            (
                *report_key,
                min(timestamps),
                max(timestamps),
                len(rows),
                len(group_rows(rows, "container")),
                len(rows) - anomaly_count,
                anomaly_count,
            )
        )
    assert headers == sorted(expected)

    report_dir = get_latest_report_dir(spark, str(tmp_path))
    anomalous_report_keys = {header[:2] for header in headers if header[-1]}
    assert len(anomalous_report_keys) < len(headers)
    sql_name_by_section = {
        "network_failures": "network_failures_by_container",
        "exceptions": "exceptions_by_container",
        "bursts": "burst_windows",
    }
    for section in [
        "severity_breakdown",
        "top_repeated_errors",
        "failing_endpoints",
        "exception_types",
        *sql_name_by_section,
    ]:
        rows = run_named_sql(sql_name_by_section.get(section, section), awkward_data)
        assert_same_rows(
            rows_of(spark.read.parquet(f"{report_dir}/{section}")),
            [
                row
                for row in rows
                if (row["host"], row["hour_start"]) in anomalous_report_keys
            ],
        )
    written_sections = [
        to_sorted_tuples(spark.read.parquet(f"{report_dir}/{name}"))
        for name in ("anomalies_by_container", "anomalous_lines", "pattern_hits")
    ]
    assert tuple(written_sections) == expected_anomaly_sections(scored)
    csv_rows = to_sorted_tuples(
        read_csv(spark, f"{report_dir}/{SCORED_LINES_CSV}"),
        "ts_ns",
        "message",
        "is_anomaly",
    )
    assert Counter(csv_rows) == Counter(
        (str(row["ts_ns"]), row["message"], str(row["is_anomaly"]).lower())
        for row in scored
    )


def test_rerun_with_host_and_time_filters_replaces_report(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        log_lines=[
            make_log_line(second, host=host)
            for second in range(5)
            for host in ("h1", "h2")
        ],
    )
    output = f"{tmp_path}/report"
    assert log_reports.detailed_log_report_job(
        spark, data_dir, output=output, host="nobody"
    ).isEmpty()
    log_reports.detailed_log_report_job(
        spark, data_dir, output=output, host="h2", since=ts_at(1), until=ts_at(3)
    )
    header_df = spark.read.parquet(f"{get_latest_report_dir(spark, output)}/header")
    assert to_sorted_tuples(header_df, "host", "first_ts", "last_ts", "anomalies") == [
        ("h2", ts_at(1), ts_at(2), 0)
    ]


def test_basic_job_writes_one_report_per_response(spark, tiny_data, tmp_path):
    output = f"{tmp_path}/report"
    csv_output = f"{tmp_path}/csv"
    lines = rows_of(
        log_reports.basic_log_report_job(
            spark, tiny_data, output=output, csv_output=csv_output
        )
    )
    columns = (
        "response_id",
        "stream_index",
        "entry_index",
        "container",
        "source",
        "ts",
        "message",
    )
    assert_same_rows(
        select_keys(lines, *columns),
        select_keys(run_named_sql("ingest_log_responses", tiny_data), *columns),
    )
    for row in lines:
        assert row["message_length"] == len(row["message"])
        assert row["level_score"] == any(
            word in row["message"].lower() for word in LEVEL_WORDS
        )
        assert (row["status"], row["anomaly_score"]) == (
            ("❌ Anomaly", -1) if row["is_anomaly"] else ("✅ Normal", 1)
        )
    reports = group_rows(lines, "response_id")
    for rows in reports.values():
        assert_anomaly_flags_match_scores(rows)
    assert (
        mean_score_error(
            max(reports.values(), key=len), ["message_length", "level_score"]
        )
        < 0.02
    )

    header_df = spark.read.parquet(f"{get_latest_report_dir(spark, output)}/header")
    expected = sorted(
        (*report_key, len(rows), sum(row["is_anomaly"] for row in rows))
        for report_key, rows in reports.items()
    )
    assert (
        to_sorted_tuples(header_df, "response_id", "total_lines", "anomalies")
        == expected
    )
    assert read_csv(spark, get_latest_report_dir(spark, csv_output)).count() == len(
        lines
    )


def test_fleet_forest_saves_single_model_for_all_hosts(
    spark, awkward_data, scored, tmp_path
):
    predictions = rows_of(
        log_reports.fleet_forest_scores(spark, awkward_data, output=str(tmp_path))
    )
    features_by_line = group_rows(scored, *LINE_COLUMNS)
    rows = [
        features_by_line[tuple(row[key] for key in LINE_COLUMNS)][0] | row
        for row in predictions
    ]
    assert len(rows) == len(scored) and mean_score_error(rows, DETAILED_FEATURES) < 0.02
    assert_anomaly_flags_match_scores(rows)

    model = ForestModel.load(spark, f"{tmp_path}/model")
    features_df = make_df(
        spark, ", ".join(f"{name} bigint" for name in DETAILED_FEATURES), rows
    )
    assert rows_of(model.score(features_df), "score", "cutoff") == select_keys(
        rows, "score", "cutoff"
    )


def test_fit_rejects_invalid_contamination(spark):
    with pytest.raises(ValueError, match="contamination"):
        ForestModel.fit(spark.range(1), ["id"], contamination=5)
