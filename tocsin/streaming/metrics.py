"""Streaming jobs on check readings and raw samples.

Rows that are due are passed to the batch operators with a small amount of state: each check's recent values and last
alert, or the last few minutes of samples for each series. The operators split skewed checks as they do in batch mode.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import MICROS_PER_SECOND, MINUTE
from tocsin.functions.numbers import is_finite
from tocsin.operators import raw_checks
from tocsin.operators.cooldown import COOLDOWN_SECONDS, apply_cooldown
from tocsin.operators.detectors import (
    ALERT_REPORT_COLUMNS,
    CHECK_KEYS,
    HISTORY_SIZE,
    READING_COLUMNS,
    ZSCORE_REPORT_COLUMNS,
    flag_readings,
    score_readings,
)
from tocsin.operators.series import RATE_MINUTES, compute_counter_windows
from tocsin.operators.skew import Transform
from tocsin.scratch import materialize
from tocsin.sinks.tables import AppendTable, KeyedTable, write_in_parallel
from tocsin.sources.tables import SCHEMAS
from tocsin.streaming.feeds import Feed
from tocsin.streaming.progress import Lookback, foreach_due_batch
from tocsin.streaming.service import BatchHandler, StreamingService

_READING_SCHEMA = SCHEMAS["check_readings"]

# Retain several recent alerts so that one with a bad timestamp doesn't evict an active cooldown.
_ALERT_HISTORY_SIZE = 4


def _is_due(time_col: str) -> Column:
    return F.unix_micros(time_col).between(F.col("due_from"), F.col("due_until"))


def _foreach_reading_batch(
    service: StreamingService,
    feed: Feed,
    name: str,
    handler: Callable[[DataFrame, Transform, int], None],
) -> None:
    """Call ``handler`` with each batch's due readings plus their history, and a filter that drops history from results."""

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        def filter_new_rows(results: DataFrame) -> DataFrame:
            due_ranges = readings.select(
                *CHECK_KEYS, "due_from", "due_until"
            ).distinct()
            return (
                results.join(due_ranges, CHECK_KEYS)
                .filter(_is_due("ts"))
                .select(results.columns)
            )

        handler(readings.select(READING_COLUMNS), filter_new_rows, batch_id)

    foreach_due_batch(
        service,
        feed,
        name,
        feed.rows().filter(is_finite("value")),
        CHECK_KEYS,
        Lookback(times=HISTORY_SIZE),
        process_batch,
    )


def track_zscores(service: StreamingService, feed: Feed) -> AppendTable:
    """Append every reading with its z-score to ``zscores``."""
    schema = f"{_READING_SCHEMA}, history_size int, z double, is_outlier boolean"
    table = AppendTable(service.spark, f"{service.output}/zscores", schema)

    def append_zscores(
        readings: DataFrame, filter_new_rows: Transform, batch_id: int
    ) -> None:
        table.append(
            filter_new_rows(score_readings(readings)).selectExpr(ZSCORE_REPORT_COLUMNS),
            batch_id,
        )

    _foreach_reading_batch(service, feed, "zscores", append_zscores)
    return table


def foreach_alert_batch(
    service: StreamingService,
    feed: Feed,
    checks: DataFrame,
    isolation: bool,
    handle: BatchHandler,
) -> None:
    """Call ``handle`` with each non-empty batch of alerts, in the output schema of ``apply_cooldown``."""
    schema = "site string, metric_id string, alerted array<bigint>"
    cooldowns = KeyedTable(
        service.spark, f"{service.output}/cooldowns", schema, CHECK_KEYS
    )
    cooldown_micros = COOLDOWN_SECONDS * MICROS_PER_SECOND
    is_outside_cooldown = f"nvl(forall(alerted, time -> abs(unix_micros(ts) - time) >= {cooldown_micros}), true)"
    history_expr = f"slice(array_prepend(nvl(alerted, array()), newest), 1, {_ALERT_HISTORY_SIZE}) as alerted"

    def emit_alerts(
        readings: DataFrame, filter_new_rows: Transform, batch_id: int
    ) -> None:
        alert_history = cooldowns.read(before=batch_id)
        candidates = flag_readings(
            readings, checks, isolation, only=filter_new_rows
        ).map(
            lambda flagged: flagged.join(alert_history, CHECK_KEYS, "left")
            .filter(is_outside_cooldown)
            .drop("alerted")
        )
        alerts = materialize(apply_cooldown(candidates))
        if not alerts.isEmpty():
            latest_times = alerts.groupBy(*CHECK_KEYS).agg(
                F.unix_micros(F.max("ts")).alias("newest")
            )
            write_in_parallel(
                service.spark,
                lambda: handle(alerts, batch_id),
                lambda: cooldowns.put(
                    latest_times.join(alert_history, CHECK_KEYS, "left").selectExpr(
                        *CHECK_KEYS, history_expr
                    ),
                    batch_id,
                ),
            )

    _foreach_reading_batch(service, feed, "check_alerts", emit_alerts)


def alert_on_breaches(
    service: StreamingService, feed: Feed, checks: DataFrame
) -> AppendTable:
    """Append threshold and z-score alerts to ``check_alerts``, at most one per check per cooldown period."""
    schema = f"{_READING_SCHEMA}, service string, threshold double, severity string, detected_by string"
    table = AppendTable(service.spark, f"{service.output}/check_alerts", schema)

    def append_alerts(alerts: DataFrame, batch_id: int) -> None:
        table.append(alerts.select(ALERT_REPORT_COLUMNS), batch_id)

    foreach_alert_batch(service, feed, checks, isolation=False, handle=append_alerts)
    return table


def _track_rates(
    service: StreamingService,
    feed: Feed,
    name: str,
    schema: str,
    select_samples: Transform,
    aggregate_rates: Transform,
) -> AppendTable:
    """Apply ``aggregate_rates`` to counter rates and append the result to table ``name`` as each site's windows close.

    Each sample is stored once and retained while it belongs to an open window. Late samples still count in open windows.
    """
    table = AppendTable(service.spark, f"{service.output}/{name}", schema)

    def append_rates(samples: DataFrame, batch_id: int) -> None:
        table.append(
            aggregate_rates(
                compute_counter_windows(samples).filter(_is_due("window_end"))
            ),
            batch_id,
        )

    foreach_due_batch(
        service,
        feed,
        name,
        select_samples(feed.rows()),
        ["site"],
        Lookback(seconds=RATE_MINUTES * MINUTE),
        append_rates,
    )
    return table


def track_error_share(service: StreamingService, feed: Feed) -> AppendTable:
    """Append each site's 5xx error rate to ``http_error_rate``."""
    schema = "site string, window_end timestamp, error_rate double, total_rate double, error_percent double"
    return _track_rates(
        service,
        feed,
        "http_error_rate",
        schema,
        raw_checks.request_samples,
        raw_checks.error_share,
    )


def track_latency(service: StreamingService, feed: Feed) -> AppendTable:
    """Append each histogram's p99 request latency to ``http_latency_p99``."""
    schema = "site string, series string, window_end timestamp, total_rate double, p99_seconds double"
    return _track_rates(
        service,
        feed,
        "http_latency_p99",
        schema,
        raw_checks.latency_samples,
        raw_checks.latency_p99,
    )
