"""Streaming-specific behavior: late and out-of-order data, timely output, and recovery after a restart."""

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward_fleet
from tests.plain_forest import reference_anomaly_scores
from tests.support import (
    assert_same_rows,
    ts_at,
    write_feed_file,
    make_df,
    make_log_line,
    nanos_at,
    select_keys,
    rows_of,
    run_named_sql,
    to_sorted_tuples,
    write_tables,
)
from tocsin.operators.log_lines import RunSchedule
from tocsin.plans import live
from tocsin.plans.catalogue import QUERIES
from tocsin.sinks.tables import AppendTable
from tocsin.sources.tables import load
from tocsin.streaming import alerts, logs, metrics
from tocsin.streaming.feeds import BATCH_BYTES_SETTING
from tocsin.streaming.outages import watch_for_outages
from tocsin.streaming.service import StreamingService


def run_in_micro_batches(service, feed, pieces):
    """Replay an ``awkward_fleet`` table in micro-batches split between duplicate rows, stopping after each batch."""
    rows = sorted(
        awkward_fleet.generate_tables()[feed.table], key=lambda row: row[feed.arrival]
    )
    split_points = [
        index
        for index in range(1, len(rows))
        if all(
            rows[index][name] == rows[index - 1][name]
            for name in rows[index]
            if name != "value"
        )
    ]
    bounds = [
        0,
        *split_points[len(split_points) // pieces :: len(split_points) // pieces][
            : pieces - 1
        ],
        len(rows),
    ]
    for start, end in zip(bounds, bounds[1:]):
        write_feed_file(feed, rows[start:end])
        if end == len(rows):
            feed.close()
        service.run()


def test_deduplicates_readings_across_batches(spark, service, feed_of, awkward_data):
    feed = feed_of("check_readings")
    scores = metrics.track_zscores(service, feed)
    breach_alerts = metrics.alert_on_breaches(
        service, feed, load(spark, awkward_data, "metric_checks")
    )
    run_in_micro_batches(service, feed, pieces=4)
    assert_same_rows(
        rows_of(scores.read()), run_named_sql("stream_metric_zscores", awkward_data)
    )
    assert_same_rows(
        rows_of(breach_alerts.read()),
        run_named_sql("stream_metric_cooldown", awkward_data),
    )


def test_histogram_buckets_of_one_scrape_can_span_batches(
    service, feed_of, awkward_data
):
    feed = feed_of("metric_samples")
    latency = metrics.track_latency(service, feed)
    run_in_micro_batches(service, feed, pieces=3)
    assert_same_rows(
        rows_of(latency.read()), run_named_sql("stream_latency_p99", awkward_data)
    )


def test_reorders_slightly_out_of_order_readings(service, feed_of):
    feed = feed_of("check_readings")
    scores = metrics.track_zscores(service, feed)
    for seconds in ([0, 100], [50]):
        write_feed_file(
            feed,
            [
                {"site": "s1", "metric_id": "m", "ts": ts_at(second), "value": 1.0}
                for second in seconds
            ],
        )
        service.run()
    feed.close()
    service.run()
    assert to_sorted_tuples(scores.read(), "ts", "history_size") == [
        (ts_at(0), 0),
        (ts_at(50), 1),
        (ts_at(100), 2),
    ]


def test_clock_skew_is_isolated_per_site_and_late_readings_are_retained(
    spark, service, feed_of
):
    feed = feed_of("check_readings")
    scores = metrics.track_zscores(service, feed)
    batches = [
        {"sound": [0, 60], "ahead": [86_400], "behind": [-120, -60]},
        {"sound": [120, 180, -5], "ahead": [120, 180], "behind": [0, 60]},
    ]
    for batch in batches:
        times = [
            (site, second) for site, seconds in batch.items() for second in seconds
        ]
        write_feed_file(
            feed,
            [
                {"site": site, "metric_id": "m", "ts": ts_at(second), "value": 1.0}
                for site, second in times
            ],
        )
        service.run()
    expected = {"ahead": [120], "behind": [-120, -60, 0], "sound": [0, 60, 120]}
    assert to_sorted_tuples(scores.read(), "site", "ts") == [
        (site, ts_at(time)) for site in expected for time in expected[site]
    ]
    late_df = AppendTable(spark, f"{service.output}/zscores_late").read()
    assert to_sorted_tuples(late_df, "site", "ts") == [("sound", ts_at(-5))]
    feed.close()
    service.run()
    assert scores.read().count() == 11


def test_future_sample_does_not_close_windows_of_other_sites(service, feed_of):
    feed = feed_of("metric_samples")
    error_shares = metrics.track_error_share(service, feed)
    for batch in (
        {"sound": 0, "behind": -120, "ahead": 86_400},
        {"sound": 240, "behind": 120},
    ):
        counter = {"metric": "http_requests_total", "labels": {}}
        write_feed_file(
            feed,
            [
                counter | {"site": site, "ts": ts_at(time), "value": 500 + time}
                for site, time in batch.items()
            ],
        )
        service.run()
    feed.heartbeat(ts_at(241))
    service.run()
    rates = to_sorted_tuples(error_shares.read(), "site", "window_end", "total_rate")
    assert rates == [("behind", ts_at(120), 1), ("sound", ts_at(240), 1)]


def test_processes_backlog_in_bounded_batches(spark, service, feed_of):
    feed, batch_sizes = feed_of("log_lines"), []
    spark.conf.set(BATCH_BYTES_SETTING, "1")
    service.each_batch(
        feed.rows(),
        "sizes",
        lambda batch_df, batch_id: batch_sizes.append(batch_df.count()),
    )
    spark.conf.unset(BATCH_BYTES_SETTING)
    for second in range(3):
        write_feed_file(feed, [make_log_line(second)] * 2)
    service.run()
    assert batch_sizes == [2, 2, 2]


def test_cooldown_persists_across_threshold_change(spark, feed_of, tmp_path):
    feed = feed_of("check_readings")
    for threshold, seconds in [(5.0, [0]), (7.0, [899, 900])]:
        service = StreamingService(spark, f"{tmp_path}/output")
        checks_df = make_df(
            spark, "metric_checks", [{"metric_id": "m", "threshold": threshold}]
        )
        breach_alerts = metrics.alert_on_breaches(service, feed, checks_df)
        write_feed_file(
            feed,
            [
                {"site": "s1", "metric_id": "m", "ts": ts_at(second), "value": 9.0}
                for second in seconds
            ],
        )
        feed.heartbeat(ts_at(seconds[-1] + 100))
        service.run()
    assert to_sorted_tuples(breach_alerts.read(), "ts", "threshold") == [
        (ts_at(0), 5.0),
        (ts_at(900), 7.0),
    ]


def test_fast_sender_clock_does_not_close_windows_early(service, feed_of):
    feed = feed_of("log_lines")
    bursts = logs.alert_on_bursts(service, feed, more_than=1)
    write_feed_file(
        feed,
        [
            make_log_line(0),
            make_log_line(1),
            make_log_line(9000, host="fast", delay=-8990),
        ],
    )
    service.run()
    write_feed_file(feed, [make_log_line(9, delay=600), make_log_line(8, delay=601)])
    service.run()
    assert bursts.read().isEmpty()
    feed.heartbeat(ts_at(611))
    service.run()
    assert to_sorted_tuples(bursts.read()) == [("h1", "app", ts_at(0), 3)]


def test_silence_alert_is_emitted_mid_stream_exactly_once_despite_crash(
    service, feed_of, monkeypatch
):
    feed = feed_of("log_lines")
    silence_alerts = logs.alert_on_silence(service, feed)
    original_append = AppendTable.append
    write_feed_file(
        feed,
        [
            make_log_line(10, host="dark"),
            *(make_log_line(second) for second in range(10, 1300, 100)),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            AppendTable, "append", lambda *args: original_append(*args) or 1 / 0
        )
        service.run()
    service.run()
    expected = [("dark", ts_at(600), "app", True)]
    assert to_sorted_tuples(silence_alerts.read().drop("last_ts_ns")) == expected
    feed.close()
    service.run()
    assert to_sorted_tuples(silence_alerts.read().drop("last_ts_ns")) == expected


@pytest.mark.parametrize("name", ["stream_silent_containers", "stream_log_alert_job"])
def test_heartbeat_triggers_alert_when_only_host_goes_silent(
    spark, feed_of, no_data, tmp_path, name
):
    feed = feed_of("log_lines")
    dirs = {"output": f"{tmp_path}/output", "inbox": f"{tmp_path}/inbox"}
    write_feed_file(feed, [make_log_line(10)])
    feed.heartbeat(ts_at(7200))
    assert to_sorted_tuples(
        QUERIES[name](spark, no_data, **dirs), "host", "run_end"
    ) == [("h1", ts_at(600))]


def test_retains_lines_from_files_arriving_after_window_close(
    spark, feed_of, no_data, tmp_path
):
    feed = feed_of("log_lines")
    dirs = {"output": f"{tmp_path}/output", "inbox": f"{tmp_path}/inbox"}
    for rows in (
        [make_log_line(2000)],
        [make_log_line(0, "overdue"), make_log_line(1900, "in time")],
    ):
        write_feed_file(feed, rows)
        live.stream_burst_alerts(spark, no_data, **dirs)
    assert to_sorted_tuples(
        AppendTable(spark, f"{tmp_path}/output/overdue_lines").read(), "message"
    ) == [("overdue",)]


@pytest.mark.parametrize(
    "schedule, dark, back",
    [(RunSchedule(), 600, 3300), (RunSchedule(120, 500), 600, 3120)],
)
def test_outage_is_opened_by_heartbeat_and_closed_by_next_line(
    service, feed_of, schedule, dark, back
):
    feed = feed_of("log_lines")
    outages = watch_for_outages(service, feed, schedule)
    write_feed_file(feed, [make_log_line(10), make_log_line(20, container="db")])
    feed.heartbeat(ts_at(dark + 600))
    service.run()
    open_outages = [
        (*scope, ts_at(dark), 2, nanos_at(20))
        for scope in [("fleet", "all"), ("host", "h1")]
    ]
    assert to_sorted_tuples(outages.read()) == [
        (*outage, None) for outage in open_outages
    ]
    write_feed_file(feed, [make_log_line(3000)])
    feed.close()
    service.run()
    assert to_sorted_tuples(outages.read()) == [
        (*outage, ts_at(back)) for outage in open_outages
    ]


def test_streaming_log_alerting_supports_overlapping_runs(spark, tmp_path):
    tables = awkward_fleet.generate_tables()
    on_time_lines = [
        row
        for row in tables["log_lines"]
        if row["received_at"].timestamp() - row["ts_ns"] / 1e9 < 599
    ]
    data_dir = write_tables(
        tmp_path, log_lines=on_time_lines, run_states=tables["run_states"]
    )
    alerts_df = live.stream_log_alert_job(
        spark, data_dir, run_seconds=600, lookback_seconds=900
    )
    assert_same_rows(
        rows_of(alerts_df), run_named_sql("overlapping_run_alerts", data_dir)
    )


def test_backfill_rejects_changed_source_table(spark, tmp_path):
    live.stream_late_lines(
        spark,
        write_tables(tmp_path, log_lines=[make_log_line(0)]),
        output=f"{tmp_path}/output",
    )
    with pytest.raises(ValueError, match="log_lines has changed"):
        live.stream_late_lines(
            spark,
            write_tables(tmp_path, log_lines=[make_log_line(0)] * 2),
            output=f"{tmp_path}/output",
        )


def test_out_of_order_webhook_is_joined_with_log_context(service, feed_of):
    webhook_feed = feed_of("alert_webhooks")
    log_feed = feed_of("log_lines")
    context = alerts.match_alerts_with_logs(service, webhook_feed, log_feed)
    write_feed_file(
        log_feed, [make_log_line(90, "clue", labels={"job": "x"}), make_log_line(5000)]
    )
    webhook = {"site": "s1", "endpoint": "grafana", "body": '{"status":"firing"}'}
    for seconds in ([100], [95, 100]):
        write_feed_file(
            webhook_feed,
            [
                webhook | {"delivery_id": second, "received_at": ts_at(second)}
                for second in seconds
            ],
        )
        service.run()
    assert to_sorted_tuples(context.read(), "delivery_id", "message") == [
        (95, "clue"),
        (100, "clue"),
    ]


@pytest.mark.parametrize("ahead", ["alerts", "lines"])
def test_context_join_waits_for_lagging_stream(service, feed_of, ahead):
    webhook_feed = feed_of("alert_webhooks")
    log_feed = feed_of("log_lines")
    context = alerts.match_alerts_with_logs(service, webhook_feed, log_feed)
    webhook = {
        "delivery_id": 1,
        "site": "s1",
        "endpoint": "grafana",
        "received_at": ts_at(100),
        "body": '{"status":"firing"}',
    }
    job_labels = {"job": "x"}
    feed_batches = [
        (webhook_feed, [webhook, webhook]),
        (
            log_feed,
            [
                make_log_line(90, "prompt", labels=job_labels),
                make_log_line(100, "slow", delay=600, labels=job_labels),
                make_log_line(99, "late", delay=700, labels=job_labels),
            ],
        ),
    ]
    for index, (feed, rows) in enumerate(
        feed_batches if ahead == "alerts" else reversed(feed_batches)
    ):
        write_feed_file(feed, rows)
        feed.close()
        service.run()
        assert to_sorted_tuples(context.read(), "place", "message") == (
            [(1, "slow"), (2, "prompt")] if index else []
        )


def test_inbox_job_resumes_from_checkpoint_and_retains_late_lines(
    spark, feed_of, no_data, tmp_path
):
    feed = feed_of("log_lines")
    dirs = {"output": f"{tmp_path}/output", "inbox": f"{tmp_path}/inbox"}
    for rows in (
        [make_log_line(0, delay=600)],
        [make_log_line(1, "tardy", delay=5000)],
        [],
    ):
        write_feed_file(feed, rows)
        totals_df = live.stream_late_lines(spark, no_data, **dirs)
    assert to_sorted_tuples(totals_df) == [("h1", ts_at(300), 1, 1, 5000 * 10**6)]
    assert to_sorted_tuples(
        AppendTable(spark, f"{tmp_path}/output/late_lines").read(), "message"
    ) == [("tardy",)]


@pytest.mark.parametrize("options", [{"inbox": "somewhere"}, {"every": "1 minute"}])
def test_rejects_incomplete_streaming_options(spark, no_data, options):
    with pytest.raises(ValueError, match="inbox"):
        live.stream_burst_alerts(spark, no_data, **options)


def test_scores_all_streamed_lines_with_same_isolation_forest(spark, awkward_data):
    scored = rows_of(live.stream_forest_scoring(spark, awkward_data))
    columns = ("host", "container", "ts_ns", "message", "message_length")
    assert_same_rows(
        select_keys(scored, *columns),
        select_keys(run_named_sql("clean_log_lines", awkward_data), *columns),
    )
    features = [(row["message_length"], row["level_score"]) for row in scored]
    scores = np.array([row["score"] for row in scored])
    assert len(set(zip(features, scores))) == len(set(features))
    assert np.abs(scores - reference_anomaly_scores(features)).mean() < 0.02
    cutoff = np.percentile(scores, 95)
    assert all(
        row["cutoff"] == pytest.approx(cutoff)
        and row["is_anomaly"] == (row["score"] > cutoff)
        for row in scored
    )
