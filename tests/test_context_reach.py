"""Tests for which log lines are scanned when looking up alert context."""

from tests.support import ts_at, make_df, make_log_line, nanos_at, to_sorted_tuples
from tocsin.operators import log_context


def test_old_alert_does_not_widen_scan_range_for_other_sites(spark, monkeypatch):
    scanned_lines = []
    original_channel_minutes = log_context._channel_minutes

    def spy_channel_minutes(lines_df, *args):
        scanned_lines.extend(to_sorted_tuples(lines_df, "site", "ts_ns"))
        return original_channel_minutes(lines_df, *args)

    monkeypatch.setattr(log_context, "_channel_minutes", spy_channel_minutes)
    alert_times = {"old": 900, "new": 7200}
    alerts = [
        {"site": site, "service": "x", "ts": ts_at(time)}
        for site, time in alert_times.items()
    ]
    lines = [
        make_log_line(time, site=site, labels={"job": "x"})
        for site in alert_times
        for time in (0, 900, 3600, 6300, 7200)
    ]
    context_df = log_context.get_context_lines(
        make_df(spark, "site string, service string, ts timestamp", alerts),
        ["site"],
        make_df(spark, "log_lines", lines),
    )
    expected = [
        ("new", nanos_at(6300)),
        ("new", nanos_at(7200)),
        ("old", nanos_at(0)),
        ("old", nanos_at(900)),
    ]
    assert to_sorted_tuples(context_df, "site", "ts_ns") == scanned_lines == expected
