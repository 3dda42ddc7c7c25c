"""Log lines are buffered in files, rather than the state store, until their window closes."""

from tests.support import (
    ts_at,
    write_feed_file,
    make_df,
    make_log_line,
    to_sorted_tuples,
)
from tocsin.streaming import logs
from tocsin.streaming.clock_guard import guard_clocks


def measure_max_state_rows(service, feed, batches):
    """Process the batches and return the peak row count of any state operator. A ``None`` batch closes the feed."""
    with service.running("0 seconds") as queries:
        for batch in batches:
            feed.close() if batch is None else write_feed_file(feed, batch)
            for query in queries:
                query.processAllAvailable()
        reports = [report for query in queries for report in query.recentProgress]
        return max(
            (
                state.numRowsTotal
                for report in reports
                for state in report.stateOperators
            ),
            default=0,
        )


def test_log_alerting_keeps_lines_out_of_state_and_excludes_overdue_lines(
    spark, service, feed_of
):
    feed = feed_of("log_lines")
    container_states_df = make_df(spark, "container_states", [])
    alerts = logs.alert_on_logs(
        service, feed, make_df(spark, "run_states", []), lambda: container_states_df
    )
    batches = [
        [make_log_line(second) for second in range(50)],
        [make_log_line(1000)],
        [make_log_line(5, "overdue")] * 3,
        None,
    ]
    assert measure_max_state_rows(service, feed, batches) < 10
    expected = [
        (ts_at(300), "new_template", 50),
        (ts_at(600), "silent_container", None),
    ]
    assert (
        to_sorted_tuples(alerts.read(), "run_end", "alert_type", "line_count")
        == expected
    )


def test_clock_guard_uses_no_state_rows_and_emits_each_window_once(service, feed_of):
    feed = feed_of("log_lines")
    offsets = guard_clocks(service, feed)
    lines = [make_log_line(0, delay=delay) for delay in range(2, 52)]
    assert (
        measure_max_state_rows(
            service,
            feed,
            [
                lines[:9],
                lines[9:],
                [make_log_line(1000)],
                [make_log_line(5, "overdue")],
                None,
            ],
        )
        == 0
    )
    expected = [(ts_at(300), -27 * 10**6, 50), (ts_at(1200), -(10**6), 1)]
    assert (
        to_sorted_tuples(offsets.read(), "window_end", "offset_us", "accepted_lines")
        == expected
    )
