import json
from datetime import timedelta
from itertools import groupby

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    ts_at,
    make_df,
    select_keys,
    rows_of,
    run_named_sql,
    to_sorted_tuples,
    write_tables,
)
from tocsin.operators.cooldown import apply_cooldown_with_counts
from tocsin.operators.isolation import score_windows
from tocsin.operators.skew import split_skewed_groups
from tocsin.plans import metric_checks

READING_COLUMNS = ("site", "metric_id", "ts", "value")


def key(row):
    return row["site"], row["metric_id"], row["ts"]


@pytest.fixture(scope="module")
def isolation(spark, awkward_data):
    return sorted(
        rows_of(metric_checks.metric_isolation_check(spark, awkward_data)), key=key
    )


def test_isolation_scores_use_trailing_window_per_reading(isolation, awkward_data):
    assert_same_rows(
        select_keys(isolation, *READING_COLUMNS, "history_size"),
        select_keys(
            run_named_sql("metric_zscores", awkward_data),
            *READING_COLUMNS,
            "history_size",
        ),
    )
    for _, rows in groupby(isolation, key=lambda row: key(row)[:2]):
        values = []
        for row in rows:
            values.append(row["value"])
            expected = (
                [array[0] for array in score_windows(np.array([values[-60:]]))]
                if len(values) > 15
                else [None, None]
            )
            assert [row["score"], row["cutoff"]] == expected
            assert row["is_outlier"] == (len(values) > 15 and expected[0] > expected[1])


def test_splitting_skewed_groups_preserves_scores(
    spark, awkward_data, isolation, max_group_rows
):
    max_group_rows(20)
    assert_same_rows(
        rows_of(metric_checks.metric_isolation_check(spark, awkward_data)), isolation
    )


def test_votes_match_individual_detector_flags(spark, awkward_data, isolation):
    flagged_keys = {
        "static": {
            key(row) for row in run_named_sql("metric_threshold_breaches", awkward_data)
        },
        "ml": {key(row) for row in isolation if row["is_outlier"]},
        "zscore": {
            key(row)
            for row in run_named_sql("metric_zscores", awkward_data)
            if row["is_outlier"]
        },
    }
    expected = [
        (
            *reading_key,
            *(reading_key in keys for keys in flagged_keys.values()),
            "+".join(
                detector
                for detector in flagged_keys
                if reading_key in flagged_keys[detector]
            ),
        )
        for reading_key in set().union(*flagged_keys.values())
        if reading_key[1] != "uncatalogued"
    ]
    votes_df = metric_checks.metric_detector_votes(spark, awkward_data)
    assert to_sorted_tuples(
        votes_df,
        *READING_COLUMNS[:3],
        "static_flag",
        "ml_flag",
        "zscore_flag",
        "detected_by",
    ) == sorted(expected)


@pytest.mark.parametrize("limit", [50, 1000])
def test_consecutive_cooldowns_match_sequential_reference(spark, limit):
    times = sorted(
        {
            ts_at(second)
            for second in [
                0,
                899.999999,
                900,
                *np.random.default_rng(1).uniform(900, 20_000, 300),
                90_000,
            ]
        }
    )
    expected = []
    for time in times:
        if not expected or time - expected[-1][0] >= timedelta(seconds=900):
            expected.append([time, 0])
        else:
            expected[-1][1] += 1
    candidates = split_skewed_groups(
        make_df(
            spark,
            "name string, ts timestamp",
            [{"name": "a", "ts": time} for time in times],
        ),
        ["name"],
        limit,
    )
    assert to_sorted_tuples(
        apply_cooldown_with_counts(candidates), "ts", "suppressed"
    ) == list(map(tuple, expected))


def test_json_catalogue_entry_adds_check_for_raw_responses(spark, tmp_path):
    def make_response(minute, value):
        body = json.dumps(
            {"data": {"result": [{"value": [ts_at(minute * 60).timestamp(), value]}]}}
        )
        return {
            "response_id": minute,
            "site": "s1",
            "metric_id": "fan_speed",
            "kind": "instant",
            "body": body,
        }

    values = ["10", "11"] * 10 + ["NaN", "+Inf", "90", "95"]
    data_dir = write_tables(
        tmp_path,
        metric_responses=[make_response(*entry) for entry in enumerate(values)],
    )
    check = {
        "metric_id": "fan_speed",
        "threshold": 80,
        "severity": "info",
        "service": "racks",
        "description": "Fan",
    }
    (tmp_path / "metric_checks.json").write_text(json.dumps([check], indent=2))
    alerts_df = metric_checks.polled_metric_alerts(spark, data_dir)
    assert to_sorted_tuples(alerts_df, "ts", "value", "service", "detected_by") == [
        (ts_at(1320), 90.0, "racks", "static+ml+zscore")
    ]
