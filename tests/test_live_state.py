"""Tests that streaming state tolerates clock skew and that its cost does not grow with fleet size or history."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_same_rows,
    ts_at,
    write_feed_file,
    make_df,
    make_log_line,
    rows_of,
    run_named_sql,
    to_sorted_tuples,
    write_tables,
)
from tocsin.sinks.tables import AppendTable
from tocsin.streaming import logs, metrics, progress
from tocsin.streaming.clock_guard import guard_clocks
from tocsin.streaming.feeds import Feed
from tocsin.streaming.repeats import StreamDeduplicator
from tocsin.streaming.service import StreamingService, restarted_if_slow

DAY = 86_400


def make_readings(seconds, site="s1", value=None):
    return [
        {"site": site, "metric_id": "m", "ts": ts_at(time), "value": value or time % 7}
        for time in seconds
    ]


def make_request_samples(seconds, site="s1", instances=1):
    counter = {"site": site, "metric": "http_requests_total"}
    return [
        counter
        | {
            "labels": {"status": status, "instance": str(instance)},
            "ts": ts_at(time),
            "value": time**power,
        }
        for time in seconds
        for instance in range(instances)
        for status, power in [("200", 1), ("500", 2)]
    ]


def collect_state_metrics(service, feed, batches):
    """Run the service and return the keyed-state operator metrics for each batch. A None batch closes the feed."""
    state_metrics = []
    with service.running("0 seconds") as queries:
        for batch in batches:
            seen_batch_ids = {
                report.batchId
                for report in queries[0].recentProgress
                if "addBatch" in report.durationMs
            }
            feed.close() if batch is None else write_feed_file(feed, batch)
            for query in queries:
                query.processAllAvailable()
            reports = [
                report
                for report in queries[0].recentProgress
                if report.batchId not in seen_batch_ids
            ]
            operators = [
                operator for report in reports for operator in report.stateOperators
            ]
            state_metrics.append(
                [
                    operator
                    for operator in operators
                    if operator.operatorName.startswith("transform")
                ]
            )
    return state_metrics


def test_temporary_clock_skew_preserves_readings_and_cooldown(
    spark, service, feed_of, tmp_path
):
    feed = feed_of("check_readings")
    checks = [{"metric_id": "m", "threshold": 50}]
    scores_table = metrics.track_zscores(service, feed)
    alerts_table = metrics.alert_on_breaches(
        service, feed, make_df(spark, "metric_checks", checks)
    )
    before_jump = make_readings(range(0, 900, 60)) + make_readings([800], value=99)
    after_jump = make_readings(range(900, 2100, 60)) + make_readings(
        [1000, 1750], value=99
    )
    after_jump += make_readings(range(0, 1200, 60), "s2") + make_readings([5], "s2", 99)
    initial_future_rows, later_future_rows = (
        make_readings([DAY, DAY + 120], site, 99) for site in ("s2", "s1")
    )
    collect_state_metrics(
        service,
        feed,
        [before_jump + initial_future_rows, later_future_rows, after_jump, None],
    )

    valid_data_dir = write_tables(
        tmp_path / "sound",
        check_readings=before_jump + after_jump,
        metric_checks=checks,
    )
    for table, query_name in [
        (scores_table, "stream_metric_zscores"),
        (alerts_table, "stream_metric_cooldown"),
    ]:
        assert_same_rows(
            [row for row in rows_of(table.read()) if row["ts"] < ts_at(DAY)],
            run_named_sql(query_name, valid_data_dir),
        )
    assert AppendTable(spark, f"{service.output}/zscores_late").read().isEmpty()
    assert_same_rows(
        rows_of(AppendTable(spark, f"{service.output}/zscores_ahead").read()),
        later_future_rows,
    )


def test_future_only_batch_does_not_close_windows_and_skewed_site_is_sharded(
    service, feed_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(progress, "_ROWS_PER_LANE", 8)
    feed = feed_of("metric_samples")
    error_rate_table = metrics.track_error_share(service, feed)
    valid_batches = [
        make_request_samples(range(start, start + 240, 60), instances=10)
        for start in (0, 240, 480)
    ]
    future_batch = make_request_samples([DAY], "other") + make_request_samples([DAY])
    state_metrics = collect_state_metrics(
        service,
        feed,
        [valid_batches[0], future_batch, valid_batches[1], valid_batches[2], None],
    )
    valid_data_dir = write_tables(
        tmp_path / "sound", metric_samples=sum(valid_batches, [])
    )
    assert_same_rows(
        rows_of(error_rate_table.read()),
        run_named_sql("stream_http_error_rate", valid_data_dir),
    )
    assert max(operator.numRowsTotal for operator in state_metrics[3]) > 3


@pytest.mark.parametrize("table", ["check_readings", "log_lines"])
def test_batch_updates_state_only_for_affected_keys(service, feed_of, table):
    feed = feed_of(table)
    fleet = [f"s{i}" for i in range(60)]
    if table == "check_readings":
        metrics.track_zscores(service, feed)
        batches = [
            [row for site in fleet for row in make_readings([0, 100], site)],
            make_readings([200]),
        ]
    else:
        logs.alert_on_signatures(service, feed)
        batches = [
            [*(make_log_line(0, host=host) for host in fleet), make_log_line(1000)],
            [make_log_line(2000)],
        ]
    fleet_updates, single_key_updates = (
        sum(operator.numRowsUpdated for operator in operators)
        for operators in collect_state_metrics(service, feed, batches)
    )
    assert fleet_updates >= len(fleet) and 0 < single_key_updates <= 3


def test_deduplication_state_stays_bounded_and_very_late_duplicates_count_once(
    service, feed_of
):
    feed = feed_of("alert_webhooks")
    first_seen_ids = []
    deduplicator = StreamDeduplicator(service, "delivery", "delivery_id", "received_at")

    def collect_first_seen_ids(batch_df, batch_id):
        first_seen_ids.extend(
            row.delivery_id
            for row in deduplicator.settle(batch_df, batch_id)
            .filter("is_first")
            .collect()
        )

    def make_deliveries(*delivery_ids):
        return [
            {
                "delivery_id": delivery_id,
                "received_at": ts_at(600 * delivery_id),
                "body": "{}",
            }
            for delivery_id in delivery_ids
        ]

    service.each_result(
        deduplicator.sightings(feed.rows()), "firsts", collect_first_seen_ids
    )
    state_metrics = collect_state_metrics(
        service,
        feed,
        [
            make_deliveries(*range(1, 40), 39),
            make_deliveries(*range(39, 80)),
            make_deliveries(0, 1, 79),
            make_deliveries(0),
        ],
    )
    assert sorted(first_seen_ids) == list(range(80))
    assert [operators[-1].numRowsTotal for operators in state_metrics] == [6] * 4


def test_clock_guard_filters_future_lines_from_downstream_jobs_across_restarts(
    spark, service, feed_of, tmp_path
):
    lines = [
        *(
            make_log_line(second, delay=delay)
            for second, delay in [
                (0, 1),
                (1, 2),
                (2, 2),
                (3, 70),
                (1200, -600),
                (0, 600),
            ]
        ),
        *[
            make_log_line(DAY, host=None, delay=10 - DAY),
            make_log_line(1201, delay=-601),
            make_log_line(0, delay=601),
            make_log_line(5, delay=2000),
        ],
        *[
            make_log_line(2000, host=None),
            make_log_line(2000, host=None),
            make_log_line(DAY, delay=4000 - DAY),
        ],
    ]
    lines = sorted(lines, key=lambda row: row["received_at"])
    feed = feed_of("log_lines")
    offsets_table = guard_clocks(service, feed)
    write_feed_file(feed, lines[:-2])
    service.run()
    write_feed_file(feed, lines[-2:])
    feed.close()
    service.run()
    assert_same_rows(
        rows_of(offsets_table.read()),
        run_named_sql("clock_offsets", write_tables(tmp_path, log_lines=lines)),
    )
    lead_seconds = to_sorted_tuples(
        AppendTable(spark, f"{service.output}/future_lines")
        .read()
        .selectExpr("lead_us div 1000000")
    )
    assert lead_seconds == [(601,), (DAY - 4000,), (DAY - 10,)]

    downstream_service = StreamingService(spark, f"{tmp_path}/behind")
    counts_table = logs.account_for_lateness(
        downstream_service, Feed(spark, f"{service.output}/accepted", "log_lines")
    )
    downstream_service.run()
    assert to_sorted_tuples(
        counts_table.read().groupBy().sum("on_time_lines", "late_lines")
    ) == [(8, 0)]


@pytest.mark.parametrize(
    "error, starts",
    [("Python worker failed to connect back.", 5), ("The store is full.", 1)],
)
def test_service_restarts_only_on_worker_timeout_with_bounded_retries(error, starts):
    attempts = []

    @restarted_if_slow
    def run():
        attempts.append(error)
        raise StreamingQueryException(error)

    with pytest.raises(StreamingQueryException):
        run()
    assert len(attempts) == starts
