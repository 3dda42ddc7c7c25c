"""Streaming jobs on log lines. Each registers its queries with a service and returns its output table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import MICROS_PER_SECOND, NANOS_PER_SECOND, floor_div
from tocsin.jobs.alert_ledger import plan_remediation
from tocsin.jobs.ingest import get_fetched_lines_table, store_log_responses
from tocsin.jobs.log_alerting import report_corrupt_states
from tocsin.operators.baselines import select_baseline_alerts
from tocsin.operators.digests import explained_digests
from tocsin.operators.forest import ForestModel
from tocsin.operators.log_alerts import (
    LOG_ALERT_COLUMNS,
    LOG_ALERT_SCHEMA,
    RENDERED_ALERT_SCHEMA,
    TEMPLATE,
    all_alerts,
    as_silence_alerts,
    saved_baselines,
)
from tocsin.operators.log_anomalies import BURST_SECONDS, with_basic_features
from tocsin.operators.log_lines import (
    CONTAINER_KEYS,
    RUN_KEYS,
    VOLUME_WINDOW_MINUTES,
    RunSchedule,
    clean_lines,
    clock_skew_micros,
    filter_lines,
    explode_runs,
    with_line_rate,
    with_run_end,
)
from tocsin.operators.models import Model
from tocsin.operators.report_sections import BURST_LINE_THRESHOLD
from tocsin.operators.silence import with_host_empty
from tocsin.operators.templates import count_templates, sign_lines
from tocsin.sinks.outbox import Outbox
from tocsin.sinks.tables import (
    AppendTable,
    SnapshotTable,
    PendingRowBuffer,
    write_in_parallel,
)
from tocsin.sources.run_states import state_entries
from tocsin.sources.tables import SCHEMAS
from tocsin.streaming.feeds import Feed, FeedWatermark
from tocsin.streaming.patterns import (
    confirmed_silences,
    follow_baselines,
    watch_containers,
)
from tocsin.streaming.service import Relay, StreamingService, SinkTable

# The streaming jobs treat a line as late if it arrives more than this many seconds after its event time.
MAX_LATENESS_SECONDS = 600

_FINDING_SCHEMA = (
    f"{RENDERED_ALERT_SCHEMA}, saved struct<avg_count double, last_alert timestamp>"
)


def _is_late() -> Column:
    return -clock_skew_micros() > MAX_LATENESS_SECONDS * MICROS_PER_SECOND


def filter_on_time_lines(raw_lines: DataFrame) -> DataFrame:
    """Filter out late-arriving lines.

    Lateness is computed per row. Relying on the watermark would make the result depend on micro-batch boundaries.
    """
    return raw_lines.filter(~_is_late())


def _aggregate_closed_windows(
    feed: Feed, lines: DataFrame, window: Column, keys: list[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate on-time lines per window, emitting each window once it can receive no more on-time lines."""
    return (
        feed.paced(lines, "ts", MAX_LATENESS_SECONDS)
        .groupBy(window, *keys)
        .agg(*agg_exprs)
    )


def aggregate_closed_runs(
    feed: Feed,
    lines: DataFrame,
    keys: list[str],
    agg_expr: Column,
    schedule: RunSchedule = RunSchedule(),
) -> DataFrame:
    """Aggregate on-time lines per run. The last run that a heartbeat closes also gets a row with null ``keys``."""
    interval = schedule.interval
    lookback = schedule.lookback
    last_closed_end = (
        floor_div(f"(unix_seconds(heartbeat) - {MAX_LATENESS_SECONDS})", interval)
        * interval
    )
    marker_rows = feed.heartbeats().select(
        F.timestamp_seconds(last_closed_end - lookback).alias("ts")
    )
    window = F.window(
        "ts",
        f"{lookback} seconds",
        f"{interval} seconds",
        f"{-lookback % interval} seconds",
    )
    windows = _aggregate_closed_windows(
        feed,
        lines.unionByName(marker_rows, allowMissingColumns=True),
        window,
        keys,
        agg_expr,
    )
    return windows.selectExpr("window.end as run_end", "* except (window)")


def store_overdue_lines(service: StreamingService, feed: Feed) -> AppendTable:
    """Append to ``overdue_lines`` the lines that were received on time but whose file reached the feed too late.

    These are the only lines the watermark can drop, because newer data has already closed their windows.
    """
    overdue_table = AppendTable(
        service.spark, f"{service.output}/overdue_lines", SCHEMAS[feed.table]
    )
    watermark = FeedWatermark(service.spark, f"{service.output}/feed_clock", feed)

    def append_overdue_lines(batch: DataFrame, batch_id: int) -> None:
        cutoff_micros = (
            F.lit(watermark.before(batch_id)) - MAX_LATENESS_SECONDS * MICROS_PER_SECOND
        )
        overdue_table.append(
            filter_on_time_lines(batch.drop("heartbeat")).filter(
                floor_div("ts_ns", 1000) < cutoff_micros
            ),
            batch_id,
        )
        watermark.advance(batch, batch_id)

    service.each_batch(feed.rows_and_heartbeats, "overdue", append_overdue_lines)
    return overdue_table


def ingest_responses(service: StreamingService, feed: Feed) -> AppendTable:
    """Flatten log store responses into the log table as they arrive."""
    service.each_batch(
        feed.rows(),
        "ingest",
        lambda batch, batch_id: store_log_responses(batch, service.output, batch_id),
    )
    return get_fetched_lines_table(service.spark, service.output)


def account_for_lateness(service: StreamingService, feed: Feed) -> AppendTable:
    """Append late lines to ``late_lines``, and per-run counts of on-time and late lines to ``lateness``.

    A late line can arrive at any time, so a run's counts are never final. Each batch appends partial counts for
    ``aggregate_lateness`` to sum, which keeps the query stateless.
    """
    late_lines_table = AppendTable(service.spark, f"{service.output}/late_lines")
    schema = "host string, run_end timestamp, on_time_lines bigint, late_lines bigint, max_delay_us bigint"
    counts_table = AppendTable(service.spark, f"{service.output}/lateness", schema)

    def record_lateness(batch: DataFrame, batch_id: int) -> None:
        per_run = with_run_end(clean_lines(batch, "received_at")).groupBy(*RUN_KEYS)
        counts = per_run.agg(
            F.count_if(~_is_late()).alias("on_time_lines"),
            F.count_if(_is_late()).alias("late_lines"),
            F.max(-clock_skew_micros()).alias("max_delay_us"),
        )
        write_in_parallel(
            service.spark,
            lambda: late_lines_table.append(batch.filter(_is_late()), batch_id),
            lambda: counts_table.append(counts, batch_id),
        )

    service.each_batch(feed.rows(), "lateness", record_lateness)
    return counts_table


def aggregate_lateness(counts: DataFrame) -> DataFrame:
    """Aggregate the partial counts in the ``lateness`` table into one row per run."""
    return counts.groupBy(*RUN_KEYS).agg(
        F.sum("on_time_lines").alias("on_time_lines"),
        F.sum("late_lines").alias("late_lines"),
        F.max("max_delay_us").alias("max_delay_us"),
    )


def alert_on_bursts(
    service: StreamingService, feed: Feed, more_than: int = BURST_LINE_THRESHOLD
) -> SinkTable:
    """Write each container log burst to ``burst_alerts`` once, with its final line count."""
    window = F.window("ts", f"{BURST_SECONDS} seconds")
    counts = _aggregate_closed_windows(
        feed,
        clean_lines(filter_on_time_lines(feed.rows())),
        window,
        CONTAINER_KEYS,
        F.count("*").alias("burst_count"),
    )
    bursts = counts.filter(F.col("burst_count") > more_than)
    return service.append(
        bursts.selectExpr(
            *CONTAINER_KEYS, "window.start as time_bucket", "burst_count"
        ),
        "burst_alerts",
    )


def track_volume(service: StreamingService, feed: Feed) -> SinkTable:
    """Write every container's line rate to ``volume_rates`` as each sliding window closes."""
    window = F.window("ts", f"{VOLUME_WINDOW_MINUTES} minutes", "1 minute")
    counts = _aggregate_closed_windows(
        feed,
        clean_lines(filter_on_time_lines(feed.rows())),
        window,
        CONTAINER_KEYS,
        F.count("*").alias("line_count"),
    )
    rates = with_line_rate(
        counts.selectExpr(*CONTAINER_KEYS, "window.end as window_end", "line_count")
    )
    return service.append(rates, "volume_rates")


def score_lines(service: StreamingService, feed: Feed, model: ForestModel) -> SinkTable:
    """Score all lines, including late ones, on their basic features and append the predictions to ``scored_lines``."""
    lines = with_basic_features(
        clean_lines(feed.rows()).select(*CONTAINER_KEYS, "ts_ns", "message")
    )
    return service.append(model.score(lines).drop("anomaly_score"), "scored_lines")


def alert_on_silence(service: StreamingService, feed: Feed) -> AppendTable:
    """Append to ``silence_alerts`` as soon as a run closes with no lines from a container.

    A heartbeat or lines from any host close a run for all hosts, so a host that stops logging entirely is also
    detected, even if it was the only host.
    """
    schema = "host string, run_end timestamp, container string, host_empty boolean, last_ts_ns bigint"
    alerts_table = AppendTable(
        service.spark, f"{service.output}/silence_alerts", schema
    )

    def append_alerts(findings: DataFrame, batch_id: int) -> None:
        alerts_table.append(
            with_host_empty(
                confirmed_silences(findings), findings.filter("finding = 'present'")
            ),
            batch_id,
        )

    service.each_result(
        _detect_silent_containers(feed, RunSchedule()), "silence", append_alerts
    )
    return alerts_table


def _detect_silent_containers(feed: Feed, schedule: RunSchedule) -> DataFrame:
    lines = clean_lines(filter_on_time_lines(feed.rows()))
    last_ts_expr = F.max("ts_ns").alias("last_ts_ns")
    return watch_containers(
        aggregate_closed_runs(
            feed, lines, CONTAINER_KEYS, last_ts_expr, schedule.back_to_back()
        ),
        schedule,
    )


def alert_on_signatures(service: StreamingService, feed: Feed) -> AppendTable:
    """Append new and spiking signatures to ``signature_alerts`` as runs close."""
    schema = (
        "host string, run_end timestamp, signature string, alert_type string, severity string, line_count bigint, "
        "avg_before double"
    )
    alerts_table = AppendTable(
        service.spark, f"{service.output}/signature_alerts", schema
    )
    keys = ["host", "signature"]
    counts = aggregate_closed_runs(
        feed,
        sign_lines(clean_lines(filter_on_time_lines(feed.rows()))),
        keys,
        F.count("*").alias("line_count"),
    )
    alerts = select_baseline_alerts(follow_baselines(counts, keys)).filter(
        "host is not null"
    )
    service.each_result(alerts.drop("avg_after"), "signatures", alerts_table.append)
    return alerts_table


def alert_on_logs(
    service: StreamingService,
    feed: Feed,
    run_states: DataFrame,
    container_states: Callable[[], DataFrame],
    model: Model | None = None,
    schedule: RunSchedule = RunSchedule(),
    links: Sequence[str] = (),
) -> AppendTable:
    """Register the full streaming log alerting pipeline. ``container_states`` is called per batch to get fresh snapshots.

    The first query mines templates from closed runs and times out silent containers. It forwards all of a run's
    findings together to a second query, which maintains the baselines and publishes the alerts.
    """
    spark, output = service.spark, service.output
    alerts_table = AppendTable(spark, f"{output}/log_alerts", LOG_ALERT_SCHEMA)
    relay = service.relay("findings", _FINDING_SCHEMA)
    _relay_findings(service, feed, relay, run_states, schedule)
    account_for_lateness(service, feed)
    service.next_stage()

    def publish_alerts(alerts: DataFrame, batch_id: int) -> None:
        write_in_parallel(
            spark,
            lambda: alerts_table.append(alerts.select(LOG_ALERT_COLUMNS), batch_id),
            lambda: Outbox(spark, output).queue_digests(
                explained_digests(alerts, model, links), batch_id
            ),
            lambda: plan_remediation(
                alerts, container_states(), output, batch_id, schedule
            ),
        )

    relayed_rows = relay.rows()
    initial_baselines = relayed_rows.filter("saved is not null").selectExpr(
        "host", "subject as template_id", "saved.*"
    )
    findings = relayed_rows.filter("saved is null").drop("saved")
    counts = findings.filter("alert_type is null").drop(
        "alert_type", "severity", "avg_count", "message"
    )
    baseline_trace = follow_baselines(
        counts.withColumnRenamed("subject", "template_id"), TEMPLATE, initial_baselines
    )
    service.each_result(
        all_alerts(baseline_trace, findings.filter("alert_type is not null")),
        "log_alerts",
        publish_alerts,
    )
    return alerts_table


def _relay_findings(
    service: StreamingService,
    feed: Feed,
    relay: Relay,
    run_states: DataFrame,
    schedule: RunSchedule,
) -> None:
    """Forward the silence alerts and template counts of closed runs. Count rows have a null ``alert_type``.

    Template mining depends on line order within a run, so lines are buffered in ``waiting_lines`` until it closes.
    The container findings signal when that happens, so no lines enter a state store. When runs overlap, lines needed
    by later runs are stored once, in ``recent_lines``. The ``saved`` baselines are sent with the first findings.
    """
    line_columns = [*CONTAINER_KEYS, "ts_ns", "message"]
    overlap_seconds = schedule.lookback - schedule.interval
    schema = "host string, container string, ts_ns bigint, message string"
    line_buffer = PendingRowBuffer(
        service.spark, f"{service.output}/waiting_lines", schema
    )
    recent_table = SnapshotTable(
        service.spark,
        f"{service.output}/recent_lines",
        f"{schema}, counted_until bigint",
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_lines = batch.filter("finding is null").select(line_columns)
        closed_runs = batch.filter("finding is not null")
        bound_exprs = (
            "min(run_end) filter (where host is not null)",
            "min(run_end) filter (where finding = 'present')",
            "max(run_end) filter (where finding <> 'ended')",
        )
        first_run_end, first_active_end, end = closed_runs.select(
            *map(F.unix_seconds, map(F.expr, bound_exprs))
        ).first()
        silences = confirmed_silences(closed_runs).drop("last_ts_ns")
        needs_init = recent_table.latest(before=batch_id) is None
        if end is None or needs_init and first_run_end is None:
            line_buffer.append(new_lines, batch_id)
            return
        if needs_init:
            report_corrupt_states(run_states, service.output)
            known_containers = state_entries(run_states).filter(
                "entry_kind = 'container'"
            )
            expected = known_containers.selectExpr(
                "host",
                f"timestamp_seconds({first_run_end}) as run_end",
                "entry_name as container",
            )
            silences = silences.union(
                expected.join(
                    closed_runs.filter("finding = 'present'"), expected.columns, "anti"
                )
            )

        pending_lines = line_buffer.read(before=batch_id).union(new_lines)
        line_buffer.replace(
            filter_lines(pending_lines, since_ns=end * NANOS_PER_SECOND), batch_id
        )
        # Older lines are overdue: an earlier batch already closed their runs.
        start = (
            end if first_active_end is None else first_active_end - schedule.interval
        )
        ready_lines = filter_lines(
            pending_lines,
            since_ns=start * NANOS_PER_SECOND,
            until_ns=end * NANOS_PER_SECOND,
        )
        lines = ready_lines.unionByName(
            recent_table.read(before=batch_id), allowMissingColumns=True
        )
        is_due = f"unix_seconds(run_end) <= {end} and nvl(unix_seconds(run_end) > counted_until, true)"
        counts = count_templates(explode_runs(lines, schedule).filter(is_due))
        counts = counts.withColumnRenamed("template_id", "subject")
        findings = counts.unionByName(
            as_silence_alerts(silences, schedule), allowMissingColumns=True
        )
        if needs_init:
            initial_baselines = saved_baselines(state_entries(run_states))
            seed_rows = initial_baselines.selectExpr(
                "host",
                "template_id as subject",
                "struct(avg_count, last_alert) as saved",
            )
            findings = findings.unionByName(seed_rows, allowMissingColumns=True)
        relay.send(findings, batch_id)
        if overlap_seconds or needs_init:
            overlap_lines = lines.filter(
                F.col("ts_ns") >= (end - overlap_seconds) * NANOS_PER_SECOND
            )
            recent_table.replace(
                overlap_lines.withColumn("counted_until", F.lit(end).cast("long")),
                batch_id,
            )

    line_stream = (
        clean_lines(filter_on_time_lines(feed.rows())).select(line_columns).dropna()
    )
    combined_stream = line_stream.unionByName(
        _detect_silent_containers(feed, schedule), allowMissingColumns=True
    )
    service.each_result(combined_stream, "findings", process_batch)
