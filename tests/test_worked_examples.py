"""Query tests with small inline inputs and hand-computed expected results. All names and text are synthetic."""

import json
import math

import pytest

from tests.support import ts_at, make_log_line, nanos_at, to_sorted_tuples, write_tables
from tocsin.plans.catalogue import QUERIES


@pytest.fixture
def run(spark, tmp_path):
    """Provide a factory that writes input tables and returns a ``query(name, columns)`` function for sorted results."""

    def make_query_runner(**tables):
        data_dir = write_tables(tmp_path, **tables)
        return lambda name, columns: to_sorted_tuples(
            QUERIES[name](spark, data_dir), *columns.split()
        )

    return make_query_runner


def make_series(metric, points, **labels):
    pairs = points.items() if isinstance(points, dict) else points
    return [
        {
            "site": "s1",
            "metric": metric,
            "labels": labels,
            "ts": ts_at(time),
            "value": value,
        }
        for time, value in pairs
    ]


def make_readings(metric_id, points, site="s1"):
    return [
        {"site": site, "metric_id": metric_id, "ts": ts_at(time), "value": value}
        for time, value in points.items()
    ]


def make_check(metric_id, threshold):
    return {
        "metric_id": metric_id,
        "threshold": threshold,
        "severity": "info",
        "service": "db",
        "description": "",
    }


def make_log_response(response_id, fetch_time, lines, status="success", lookback=300):
    streams = [
        {
            "stream": {"host": "h1", "container_name": name},
            "values": [[str(nanos_at(time)), "ok"]],
        }
        for name, time in lines
    ]
    body = json.dumps({"status": status, "data": {"result": streams}})
    return {
        "response_id": response_id,
        "host": "h1",
        "fetched_at": ts_at(fetch_time),
        "lookback_s": lookback,
        "body": body,
    }


def make_instant_response(response_id, *values):
    now = ts_at(60 * response_id)
    result = [
        {"metric": {"n": str(n)}, "value": [now.timestamp(), value]}
        for n, value in enumerate(values)
    ]
    metadata = {"site": "s1", "metric_id": "m", "kind": "instant", "fetched_at": now}
    return {
        "response_id": response_id,
        "body": json.dumps({"data": {"result": result}}),
        **metadata,
    }


def test_samples_are_cleaned_and_go_stale_after_five_minutes(run):
    points = [(0, 1), (0, 3), (30, math.nan), (421, 7), (500, None)]
    query = run(
        metric_samples=make_series("g", points, b="2", a="1")
        + make_series("g", {0: 2}, a="1", c="", b="2")
    )
    cleaned = query("clean_metric_samples", "series ts value copies")
    assert cleaned == [("a=1,b=2", ts_at(0), 3, 3), ("a=1,b=2", ts_at(421), 7, 1)]
    assert query("latest_series_values", "ts value samples") == [(ts_at(421), 7, 2)]
    steps = [(ts_at(time), 3) for time in range(0, 241, 60)] + [
        (ts_at(time), 7) for time in range(480, 721, 60)
    ]
    assert query("series_resample", "step_ts value") == steps


def test_counter_rate_handles_resets_and_uses_right_closed_windows(run):
    query = run(
        metric_samples=make_series("jobs_total", {0: 100, 60: 160, 300: 30})
        + make_series("a_gauge", {0: 1, 60: 2})
    )
    before_reset = [(ts_at(end), 2, 60, 1.0) for end in (60, 120, 180, 240)]
    assert query("counter_rates", "window_end samples increase rate") == [
        *before_reset,
        (ts_at(300), 2, 30, 0.125),
    ]


def test_cpu_usage_is_mean_rate_of_non_idle_modes(run):
    modes = {"user": 120, "system": 60, "idle": 240}
    rows = [
        row
        for mode, end_value in modes.items()
        for row in make_series(
            "node_cpu_seconds_total", {0: 0, 240: end_value}, mode=mode
        )
    ]
    assert run(metric_samples=rows)(
        "cpu_usage_percent", "window_end series_count cpu_percent"
    ) == [(ts_at(240), 2, 37.5)]


def test_used_percent_requires_both_gauges_and_nonzero_total(run):
    rows = make_series("node_memory_MemAvailable_bytes", {0: 1, 60: 0, 120: 1})
    rows += make_series("node_memory_MemTotal_bytes", {0: 4, 60: 0})
    for path in ("/", "/data"):
        rows += make_series("node_filesystem_free_bytes", {0: 5}, mountpoint=path)
        rows += make_series("node_filesystem_size_bytes", {0: 10}, mountpoint=path)
    expected = [
        ("disk_usage", ts_at(0), 50),
        ("memory_high", ts_at(0), 75),
        ("memory_high", ts_at(60), None),
    ]
    assert (
        run(metric_samples=rows)(
            "memory_disk_used_percent", "metric_id ts used_percent"
        )
        == expected
    )


@pytest.mark.parametrize("name", ["http_error_rate", "stream_http_error_rate"])
def test_error_rate_counts_only_three_digit_statuses_and_requires_traffic(run, name):
    rows = make_series("http_requests_total", {600: 9, 840: 9}, status="200")
    for status, end_value in {"200": 240, "503": 120, "5030": 120}.items():
        rows += make_series(
            "http_requests_total", {0: 0, 240: end_value}, status=status
        )
    actual = run(metric_samples=rows)(
        name, "window_end error_rate total_rate error_percent"
    )
    assert actual == [(ts_at(240), 0.5, 2, 25), (ts_at(840), 0, 0, None)]


@pytest.mark.parametrize("name", ["http_latency_p99", "stream_latency_p99"])
def test_p99_is_interpolated_and_requires_inf_bucket_with_traffic(run, name):
    histograms = {
        "between": {"1": 120, "3": 240, "+Inf": 240},
        "beyond": {"1": 120, "+Inf": 240},
        "idle": {"1": 0, "+Inf": 0},
        "unbounded": {"1": 240},
    }
    rows = [
        row
        for job, buckets in histograms.items()
        for bound, end_value in buckets.items()
        for row in make_series(
            "http_request_duration_seconds_bucket",
            {0: 0, 240: end_value},
            job=job,
            le=bound,
        )
    ]
    assert run(metric_samples=rows)(name, "series total_rate p99_seconds") == [
        ("job=between", 1, pytest.approx(2.96)),
        ("job=beyond", 1, 1),
        ("job=idle", 0, None),
        ("job=unbounded", None, None),
    ]


def test_restarts_use_one_hour_window_and_alert_once_per_cooldown(run):
    rows = make_series(
        "kube_pod_container_status_restarts_total", {0: 2, 1800: 8}, pod="p"
    )
    query = run(metric_samples=rows, metric_checks=[make_check("pod_restarts", 5)])
    assert query("pod_restart_increase", "window_end restarts") == [
        (ts_at(end), 6) for end in range(1800, 3600, 60)
    ]
    assert query("checks_from_raw_samples", "ts value") == [
        (ts_at(1800), 6),
        (ts_at(2700), 6),
    ]


def test_parses_reply_json_between_outermost_braces(run):
    # Synthetic LLM responses.
    wrapped_json = 'So: {"root_cause": "a {b}", "remediation": ["x"]} Bye.'
    replies = [(200, wrapped_json), (200, "no idea"), (200, "{oops}"), (500, "{}")]
    rows = [
        {"reply_id": n, "http_status": status, "reply_text": text}
        for n, (status, text) in enumerate(replies)
    ]
    assert run(model_replies=rows)(
        "parse_rca_replies", "reply_id outcome root_cause remediation"
    ) == [
        (0, "ok", "a {b}", ["x"]),
        (1, "no_json", None, None),
        (2, "bad_json", None, None),
        (3, "call_failed", None, None),
    ]


def test_status_board_shows_latest_reading_and_never_flags_zero_as_anomaly(run):
    readings = (
        make_readings("high", {0: 1, 60: 5.00006})
        + make_readings("level", {0: 5})
        + make_readings("lost", {0: 9, 60: math.nan})
    )
    checks = [make_check(name, 5) for name in ("high", "level", "lost", "never")] + [
        make_check("zero", -1)
    ]
    query = run(
        check_readings=readings + make_readings("zero", {0: 0}), metric_checks=checks
    )
    assert query("check_status_board", "metric_id value status") == [
        ("high", 5.0001, "ANOMALY"),
        ("level", 5, "OK"),
        ("lost", None, "NO DATA"),
        ("never", None, "NO DATA"),
        ("zero", 0, "OK"),
    ]


def test_rolling_history_keeps_last_sixty_values(run):
    query = run(
        check_readings=make_readings(
            "m", {0: 1000} | {time: 10 + 4 * (time % 2) for time in range(1, 61)}
        )
    )
    expected = [
        (position, ts_at(position), pytest.approx(1 if position % 2 else -1))
        for position in range(1, 61)
    ]
    assert query("metric_rolling_history", "place ts standardized") == expected


def test_recent_anomalies_returns_latest_fifty_across_checks_and_webhooks(run):
    webhook = {
        "delivery_id": 1,
        "site": "s1",
        "endpoint": "grafana",
        "body": '{"status":"firing"}',
    }
    webhook["received_at"] = ts_at(53_000)
    readings = make_readings("m", {900 * number: 9 for number in range(60)})
    query = run(
        check_readings=readings,
        metric_checks=[make_check("m", 5)],
        alert_webhooks=[webhook],
    )
    actual = query("recent_anomalies", "place ts detected_by on_dashboard")
    assert actual[:2] == [
        (1, ts_at(53_100), "static", True),
        (2, ts_at(53_000), "grafana", True),
    ]
    assert actual[10][3] is False and actual[-1] == (50, ts_at(9900), "static", False)


def test_basic_report_sections(run):
    lines = [
        *[make_log_line(1, "connect to 10.0.0.1:80 refused", "web")] * 2,
        make_log_line(2, "no route to host 10.0.0.2:53", "dns"),
        make_log_line(3, "Traceback: KeyError, then KeyError in RetryException", "web"),
        make_log_line(4, "warning: slow", "web"),
        *[make_log_line(10, "tick", "clock")] * 51,
        *[make_log_line(20, "tick", "clock")] * 50,
    ]
    query = run(log_lines=lines)
    assert query("severity_breakdown", "severity_score line_count") == [
        (1, 101),
        (2, 1),
        (3, 3),
        (4, 1),
        (5, 0),
    ]
    assert query("top_repeated_errors", "place container line_count") == [
        (1, "web", 2),
        (2, "dns", 1),
        (3, "web", 1),
    ]
    assert query("network_failures_by_container", "place container failures") == [
        (1, "web", 2),
        (2, "dns", 1),
    ]
    assert query("failing_endpoints", "place endpoint mentions") == [
        (1, "10.0.0.1:80", 2),
        (2, "10.0.0.2:53", 1),
    ]
    assert query("exceptions_by_container", "container exceptions") == [("web", 1)]
    assert query("exception_types", "exception_type mentions") == [
        ("KeyError", 2),
        ("RetryException", 1),
    ]
    assert query("burst_windows", "container time_bucket burst_count") == [
        ("clock", ts_at(10), 51)
    ]


def test_alerts_on_breach_in_any_series_of_response(run):
    responses = [
        make_instant_response(0, "1", "+Inf"),
        make_instant_response(1, "NaN", "2", "7"),
    ]
    query = run(metric_responses=responses, metric_checks=[make_check("m", 5)])
    values = query("instant_series_values", "response_id series value")
    assert values == [
        (0, "n=0", 1),
        (0, "n=1", math.inf),
        (1, "n=0", None),
        (1, "n=1", 2),
        (1, "n=2", 7),
    ]
    assert query("polled_metric_alerts", "ts value detected_by") == [
        (ts_at(60), 7, "static")
    ]
