"""Stream processing of alerts from metric detectors and webhooks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import MICROS_PER_SECOND, MINUTE, NANOS_PER_SECOND, to_nanos
from tocsin.jobs.alert_handling import AlertHandler, EnrichmentContext
from tocsin.operators.log_context import LOOKBACK_MINUTES, get_context_lines
from tocsin.sinks.tables import AppendTable, SnapshotTable, write_in_parallel
from tocsin.sources.tables import SCHEMAS
from tocsin.sources.webhooks import WEBHOOK_ALERT_KEY, firing_alerts, parse_deliveries
from tocsin.streaming.feeds import Feed, FeedWatermark
from tocsin.streaming.logs import (
    MAX_LATENESS_SECONDS,
    account_for_lateness,
    filter_on_time_lines,
)
from tocsin.streaming.metrics import foreach_alert_batch
from tocsin.streaming.repeats import StreamDeduplicator
from tocsin.streaming.service import StreamingService


def handle_readings(
    service: StreamingService,
    feed: Feed,
    checks: DataFrame,
    surroundings: Callable[[], EnrichmentContext],
) -> AppendTable:
    """Evaluate incoming readings and handle their alerts. ``surroundings`` reloads the enrichment context per batch."""
    handler = AlertHandler(service.spark, service.output)

    def process_batch(alerts: DataFrame, batch_id: int) -> None:
        handler.handle_check_alerts(alerts, surroundings(), batch_id)

    foreach_alert_batch(service, feed, checks, isolation=True, handle=process_batch)
    return handler.alerts


def _create_delivery_deduplicator(service: StreamingService) -> StreamDeduplicator:
    return StreamDeduplicator(service, "delivery", "delivery_id", "received_at")


def handle_webhooks(
    service: StreamingService, feed: Feed, surroundings: Callable[[], EnrichmentContext]
) -> AppendTable:
    """Deduplicate and handle incoming webhook deliveries. ``surroundings`` reloads the enrichment context per batch."""
    handler = AlertHandler(service.spark, service.output)
    deduplicator = _create_delivery_deduplicator(service)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = deduplicator.settle(batch_df, batch_id).filter("is_first")
        handler.handle_deliveries(
            parse_deliveries(deliveries), surroundings(), batch_id
        )

    service.each_result(deduplicator.sightings(feed.rows()), "webhooks", process_batch)
    return handler.alerts


def _compact_spans(spans: DataFrame, batch_id: int) -> DataFrame:
    """Merge the time spans of batch ranges (``low`` to ``high``), keeping about 64 for each doubling of batch age."""
    level = F.expr(f"greatest(int(log2({batch_id} - low + 1)) - 6, 0)")
    grouped = spans.withColumn("level", level).groupBy(
        "level", F.expr("shiftright(low, level)")
    )
    aggregations = {"low": F.min, "high": F.max, "first_ns": F.min, "last_ns": F.max}
    return grouped.agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items())
    ).select(*aggregations)


def match_alerts_with_logs(
    service: StreamingService, webhook_feed: Feed, log_feed: Feed
) -> AppendTable:
    """Append each webhook alert's log context to ``alert_context`` once no on-time line can change it.

    A stream-stream join would pair every alert with every line in its site and lookback window. Instead, lines are
    written directly to the ``lines`` table, and deliveries are buffered until the log watermark passes them, so no
    delivery is dropped as late. ``line_spans`` indexes the time range of each batch of lines, so only batches that
    overlap the alerts' lookback are read. Older spans are progressively compacted to keep the index small.
    """
    spark, output = service.spark, service.output
    context_schema = "delivery_id bigint, alert_index int, place int, selector int, ts_ns bigint, message string"
    context = AppendTable(spark, f"{output}/alert_context", context_schema)
    line_schema = "site string, labels map<string,string>, ts_ns bigint, message string"
    lines_table = AppendTable(spark, f"{output}/lines", line_schema)
    spans = SnapshotTable(
        spark,
        f"{output}/line_spans",
        "low bigint, high bigint, first_ns bigint, last_ns bigint",
    )
    deduplicator = _create_delivery_deduplicator(service)
    pending_table = SnapshotTable(
        spark, f"{output}/waiting_deliveries", SCHEMAS[webhook_feed.table]
    )
    log_watermark = FeedWatermark(spark, f"{output}/log_clock", log_feed)
    deliveries = webhook_feed.rows()

    def attach_log_context(batch_df: DataFrame, batch_id: int) -> None:
        logs_df = batch_df.filter("delivery_id is null")
        lines = filter_on_time_lines(logs_df).select(
            "site", "labels", "ts_ns", "message"
        )
        span = lines.selectExpr(
            f"{batch_id}L as low", f"{batch_id}L as high", "min(ts_ns)", "max(ts_ns)"
        ).dropna()
        new_deliveries = deduplicator.settle(
            batch_df.filter("delivery_id is not null"), batch_id
        ).filter("is_first")
        pending_df = pending_table.read(before=batch_id).union(
            new_deliveries.select(deliveries.columns)
        )
        cutoff_us = (
            F.lit(log_watermark.advance(logs_df, batch_id))
            - MAX_LATENESS_SECONDS * MICROS_PER_SECOND
        )
        is_ready = (F.unix_micros("received_at") < cutoff_us).eqNullSafe(True)
        write_in_parallel(
            spark,
            lambda: lines_table.append(lines, batch_id),
            lambda: spans.replace(
                _compact_spans(spans.read(before=batch_id).union(span), batch_id),
                batch_id,
            ),
            lambda: pending_table.replace(pending_df.filter(~is_ready), batch_id),
        )
        ready_df = pending_df.filter(is_ready)
        first_ns, last_ns = ready_df.agg(
            F.min(to_nanos("received_at")), F.max(to_nanos("received_at"))
        ).first()
        if first_ns is not None:
            overlaps = f"last_ns >= {first_ns - LOOKBACK_MINUTES * MINUTE * NANOS_PER_SECOND} and first_ns <= {last_ns}"
            overlapping_spans = (
                spans.read(before=batch_id + 1).filter(overlaps).collect()
            )
            batch_ids = {
                log_batch_id
                for row in overlapping_spans
                for log_batch_id in range(row.low, row.high + 1)
            }
            alerts = firing_alerts(parse_deliveries(ready_df))
            context.append(
                get_context_lines(
                    alerts, WEBHOOK_ALERT_KEY, lines_table.read(sorted(batch_ids))
                ),
                batch_id,
            )

    combined_df = deduplicator.sightings(deliveries).unionByName(
        log_feed.rows_and_heartbeats, allowMissingColumns=True
    )
    service.each_result(combined_df, "context", attach_log_context)
    account_for_lateness(service, log_feed)
    return context
