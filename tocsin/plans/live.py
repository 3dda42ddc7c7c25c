"""Streaming job entry points.

With an ``inbox``, a job reads incoming files from ``<inbox>/<table>``, either once until it has caught up or
continuously at the trigger interval ``every``. Without an inbox, it backfills by replaying the stored table as a
bounded stream. In both modes it returns the contents of its result table after the run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tocsin.functions.clock import HOUR, RUN_INTERVAL_SECONDS
from tocsin.operators.forest import ForestModel
from tocsin.operators.isolation import CONTAMINATION
from tocsin.operators.log_anomalies import BASIC_FEATURES, with_basic_features
from tocsin.operators.log_context import ERROR_KEYWORDS
from tocsin.operators.log_lines import MAX_CLOCK_SKEW_SECONDS, RunSchedule
from tocsin.operators.models import Model
from tocsin.operators.routing import DEFAULT_ON_CALL
from tocsin.plans.alert_handling import (
    CHECK_ALERT_REPORT_COLUMNS,
    WEBHOOK_ALERT_REPORT_COLUMNS,
)
from tocsin.plans.inputs import load_log_table, resolve_output_folder, surroundings
from tocsin.scratch import new_scratch_path, scratch_scope
from tocsin.sinks.tables import CommitDirectory
from tocsin.sources.tables import load
from tocsin.streaming import alerts, logs, metrics
from tocsin.streaming.clock_guard import guard_clocks
from tocsin.streaming.feeds import END_OF_TIME, Feed, RawFeed
from tocsin.streaming.intake import RAW_TABLES, take_in
from tocsin.streaming.outages import watch_for_outages
from tocsin.streaming.refit import REFIT_SECONDS, PeriodicRefitScorer
from tocsin.streaming.replay import replay
from tocsin.streaming.service import StreamingService, SinkTable

# Columns a backfill can drop for jobs that only count lines.
_LINE_CONTENT_COLUMNS = ("message", "labels")


class _ReadableTable(Protocol):
    def read(self) -> DataFrame: ...


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., _ReadableTable],
    tables: list[str],
    output: str | None,
    inbox: str | None,
    every: str | None,
    unused: Sequence[str] = (),
    ending: datetime = END_OF_TIME,
    feed_type: type[Feed] = Feed,
) -> DataFrame:
    if inbox and not output:
        raise ValueError(
            "a job that reads an inbox needs an output folder, where it finds its checkpoints again"
        )
    if every and not inbox:
        raise ValueError(
            "a job can only keep running on an inbox; a backfill ends with its table"
        )
    service = StreamingService(spark, resolve_output_folder(spark, output))
    with scratch_scope():
        feed_dir = inbox or (
            f"{output}/backfill" if output else new_scratch_path(spark, "backfill")
        )
        feeds = [
            feed_type(spark, feed_dir, table, in_portions=not inbox) for table in tables
        ]
        result_table = job(service, *feeds)
        if inbox:
            for feed in feeds:
                if feed.has_watermark and feed.table == "log_lines":
                    logs.store_overdue_lines(service, feed)
            service.run(every)
        else:
            replay(
                service,
                {
                    feed: load(spark, data_dir, feed.table).drop(*unused)
                    for feed in feeds
                },
                ending=ending,
            )
    return result_table.read()


def stream_log_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flatten log store responses into the log table as they arrive."""
    return _run_streaming_job(
        spark, data_dir, logs.ingest_responses, ["log_responses"], output, inbox, every
    ).drop("date")


def stream_raw_intake_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest log responses, metric responses and webhooks from raw JSON files, recording each payload's outcome.

    Other streaming jobs can use ``<output>/feeds`` as their inbox.
    """
    return _run_streaming_job(
        spark, data_dir, take_in, RAW_TABLES, output, inbox, every, feed_type=RawFeed
    )


def stream_clock_guard_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    max_lead_seconds: int = MAX_CLOCK_SKEW_SECONDS,
    max_delay_seconds: int = logs.MAX_LATENESS_SECONDS,
) -> DataFrame:
    """Measure clock skew per host and quarantine future-dated lines before they advance any watermark.

    Other streaming log jobs can use ``<output>/accepted`` as their inbox.
    """
    job = partial(
        guard_clocks,
        max_lead_seconds=max_lead_seconds,
        max_delay_seconds=max_delay_seconds,
    )
    return _run_streaming_job(spark, data_dir, job, ["log_lines"], output, inbox, every)


def stream_late_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count the lines per run that arrived too late for streaming alerts, and store them for inspection."""
    return logs.aggregate_lateness(
        _run_streaming_job(
            spark,
            data_dir,
            logs.account_for_lateness,
            ["log_lines"],
            output,
            inbox,
            every,
        )
    )


def stream_burst_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert when a container logs more than 50 lines in 10 seconds."""
    return _run_streaming_job(
        spark,
        data_dir,
        logs.alert_on_bursts,
        ["log_lines"],
        output,
        inbox,
        every,
        _LINE_CONTENT_COLUMNS,
    )


def stream_log_volume_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each container's lines per second over a 5-minute sliding window."""
    return _run_streaming_job(
        spark,
        data_dir,
        logs.track_volume,
        ["log_lines"],
        output,
        inbox,
        every,
        _LINE_CONTENT_COLUMNS,
    )


def stream_silent_containers(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect when a container stops logging, without waiting for it or its host to resume."""
    return _run_streaming_job(
        spark,
        data_dir,
        logs.alert_on_silence,
        ["log_lines"],
        output,
        inbox,
        every,
        _LINE_CONTENT_COLUMNS,
    )


def stream_signature_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a frequency baseline per signature, and alert on new or spiking signatures as runs close."""
    return _run_streaming_job(
        spark, data_dir, logs.alert_on_signatures, ["log_lines"], output, inbox, every
    )


def stream_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score lines on arrival with a saved isolation forest, trained on the stored lines at first startup."""

    def scoring_job(service: StreamingService, feed: Feed) -> SinkTable:
        model_path = f"{service.output}/model"
        if CommitDirectory(spark, model_path).latest() is None:
            ForestModel.fit(
                with_basic_features(load_log_table(spark, data_dir)), BASIC_FEATURES
            ).save(spark, model_path)
        return logs.score_lines(service, feed, ForestModel.load(spark, model_path))

    return _run_streaming_job(
        spark, data_dir, scoring_job, ["log_lines"], output, inbox, every
    )


def stream_forest_refit_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    refit_seconds: int = REFIT_SECONDS,
    lookback_seconds: int = HOUR,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Score incoming lines, refitting the isolation forest and cutoff on the past hour every 15 minutes by default."""
    options = {
        "refit_seconds": refit_seconds,
        "lookback_seconds": lookback_seconds,
        "contamination": contamination,
    }
    unused_columns = ["site", "source", "compose_service", "labels"]
    return _run_streaming_job(
        spark,
        data_dir,
        partial(PeriodicRefitScorer, **options),
        ["log_lines"],
        output,
        inbox,
        every,
        unused_columns,
    )


def stream_log_alert_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    run_seconds: int = RUN_INTERVAL_SECONDS,
    lookback_seconds: int | None = None,
    model: Model | None = None,
    links: Sequence[str] = (),
) -> DataFrame:
    """Run log alerting as a service that alerts as each run closes and persists its state across restarts."""
    job = partial(
        logs.alert_on_logs,
        run_states=load(spark, data_dir, "run_states"),
        container_states=partial(load, spark, data_dir, "container_states"),
        model=model,
        schedule=RunSchedule(run_seconds, lookback_seconds or run_seconds),
        links=links,
    )
    return _run_streaming_job(spark, data_dir, job, ["log_lines"], output, inbox, every)


def stream_feed_outage_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    run_seconds: int = RUN_INTERVAL_SECONDS,
    lookback_seconds: int | None = None,
    quiet_seconds: int | None = None,
) -> DataFrame:
    """Alert on host-level or feed-wide log outages, even if no further lines arrive, and record recoveries.

    With an inbox, idle time is derived from the producer's heartbeats. For a backfill, ``quiet_seconds`` sets the
    idle time after the table's last line.
    """
    end_time = END_OF_TIME
    if quiet_seconds is not None:
        if inbox:
            raise ValueError(
                "on an inbox, heartbeats say how long the feed has been quiet"
            )
        last_received_micros = (
            load(spark, data_dir, "log_lines")
            .selectExpr("nvl(unix_micros(max(received_at)), 0)")
            .first()[0]
        )
        end_time = datetime.fromtimestamp(quiet_seconds, timezone.utc) + timedelta(
            microseconds=last_received_micros
        )
    job = partial(
        watch_for_outages,
        schedule=RunSchedule(run_seconds, lookback_seconds or run_seconds),
    )
    return _run_streaming_job(
        spark,
        data_dir,
        job,
        ["log_lines"],
        output,
        inbox,
        every,
        _LINE_CONTENT_COLUMNS,
        end_time,
    )


def stream_metric_zscores(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute each incoming reading's rolling z-score against the preceding readings."""
    return _run_streaming_job(
        spark, data_dir, metrics.track_zscores, ["check_readings"], output, inbox, every
    )


def stream_metric_cooldown(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Raise threshold and z-score alerts as readings arrive, persisting cooldown state across restarts."""
    job = partial(
        metrics.alert_on_breaches, checks=load(spark, data_dir, "metric_checks")
    )
    return _run_streaming_job(
        spark, data_dir, job, ["check_readings"], output, inbox, every
    )


def stream_http_error_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each site's HTTP 5xx error rate as counter samples arrive."""
    return _run_streaming_job(
        spark,
        data_dir,
        metrics.track_error_share,
        ["metric_samples"],
        output,
        inbox,
        every,
    )


def stream_latency_p99(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update p99 request latency as histogram samples arrive."""
    return _run_streaming_job(
        spark, data_dir, metrics.track_latency, ["metric_samples"], output, inbox, every
    )


def stream_metric_anomaly_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    catalogues: str | None = None,
    on_call: str = DEFAULT_ON_CALL,
    model: Model | None = None,
    keywords: Sequence[str] = ERROR_KEYWORDS,
    links: Sequence[str] = (),
) -> DataFrame:
    """Run the metric detectors as a service that queues one email per alert; history and cooldowns survive restarts."""
    options = {"on_call": on_call, "model": model, "keywords": keywords, "links": links}
    job = partial(
        alerts.handle_readings,
        checks=load(spark, catalogues or data_dir, "metric_checks"),
        surroundings=partial(surroundings, spark, data_dir, catalogues, **options),
    )
    return _run_streaming_job(
        spark, data_dir, job, ["check_readings"], output, inbox, every
    ).selectExpr(CHECK_ALERT_REPORT_COLUMNS)


def stream_webhook_alert_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
    catalogues: str | None = None,
    on_call: str = DEFAULT_ON_CALL,
    model: Model | None = None,
    keywords: Sequence[str] = ERROR_KEYWORDS,
    links: Sequence[str] = (),
) -> DataFrame:
    """Run webhook handling as a service that queues exactly one email per firing alert."""
    options = {"on_call": on_call, "model": model, "keywords": keywords, "links": links}
    load_context = partial(
        surroundings, spark, data_dir, catalogues, recorded_replies=True, **options
    )
    job = partial(alerts.handle_webhooks, surroundings=load_context)
    return _run_streaming_job(
        spark, data_dir, job, ["alert_webhooks"], output, inbox, every
    ).selectExpr(WEBHOOK_ALERT_REPORT_COLUMNS)


def stream_alert_log_context(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the alert stream with the log stream, waiting for late-arriving lines."""
    return _run_streaming_job(
        spark,
        data_dir,
        alerts.match_alerts_with_logs,
        ["alert_webhooks", "log_lines"],
        output,
        inbox,
        every,
    )
