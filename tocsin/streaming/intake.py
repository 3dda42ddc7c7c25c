"""Ingest raw JSON from store responses and alert webhooks into the feeds that the streaming jobs read.

Bodies are deduplicated and parsed once with the batch parsers. The results are written to the ``feeds`` inbox in the
output directory: log lines, readings, range points as samples, and webhook calls. Malformed records are quarantined
without affecting the rest of the batch.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.text import UNKNOWN
from tocsin.scratch import materialize
from tocsin.sinks.tables import AppendTable, write_in_parallel
from tocsin.sources import log_responses, metric_responses, webhooks
from tocsin.streaming.feeds import RawFeed, publish_batch
from tocsin.streaming.repeats import StreamDeduplicator
from tocsin.streaming.service import StreamingService

_AUDIT_SCHEMA = "body_id bigint, copies bigint, failed boolean, records bigint, first_ts timestamp, last_ts timestamp"
_QUARANTINE_SCHEMA = "body_id bigint, reason string, raw_text string, failed boolean"


class ParseResult(NamedTuple):
    """Parser output: the ``(id, ts)`` of the parsed ``records``, ``faults`` to quarantine, and output rows by feed.

    A fault is marked ``failed`` if it affects a whole body rather than a single entry.
    """

    records: DataFrame
    faults: DataFrame
    feeds: dict[str, DataFrame]


def _parse_logs(responses: DataFrame) -> ParseResult:
    entries = materialize(log_responses.flatten_responses(responses))
    lines = log_responses.select_valid_lines(entries, "fetched_at")
    feed_rows = lines.withColumnsRenamed(
        {"container": "container_name", "fetched_at": "received_at"}
    ).drop("ts")
    is_failed = F.col("reason").isin(*log_responses.RESPONSE_FAILURE_REASONS)
    errors = log_responses.select_rejected_entries(entries).select(
        "response_id", "reason", "rejected_text", is_failed
    )
    return ParseResult(
        lines.select("response_id", "ts"),
        errors,
        {"log_lines": feed_rows.withColumn("site", F.lit(UNKNOWN))},
    )


def _parse_metrics(responses: DataFrame) -> ParseResult:
    parsed = materialize(metric_responses.parse_responses(responses))
    readings = metric_responses.extract_instant_readings(
        parsed.filter("kind = 'instant'")
    ).filter("outcome = 'ok'")
    points = metric_responses.extract_range_points(
        parsed.filter("kind = 'range'"), "labels"
    )
    feeds = {
        "check_readings": readings,
        "metric_samples": points.withColumnRenamed("metric_id", "metric"),
    }
    return ParseResult(
        readings.select("response_id", "ts").union(points.select("response_id", "ts")),
        metric_responses.select_failed_responses(parsed).selectExpr(
            "response_id", "reason", "failed_body", "true"
        ),
        {table: rows.filter("ts is not null") for table, rows in feeds.items()},
    )


def _parse_webhooks(calls: DataFrame) -> ParseResult:
    deliveries = materialize(webhooks.parse_deliveries(calls))
    alerts = webhooks.firing_alerts(deliveries)
    invalid_deliveries = webhooks.select_invalid_deliveries(deliveries)
    errors = invalid_deliveries.selectExpr(
        "delivery_id", "reason", "failed_body", "reason <> 'unknown_endpoint'"
    )
    feeds = {
        "alert_webhooks": calls.join(invalid_deliveries, "delivery_id", "anti"),
        "firing_alerts": alerts,
    }
    return ParseResult(alerts.select("delivery_id", "ts"), errors, feeds)


class _SourceConfig(NamedTuple):
    name: str
    key: str
    parse: Callable[[DataFrame], ParseResult]


_SOURCES = {
    "log_responses": _SourceConfig("logs", "response_id", _parse_logs),
    "metric_responses": _SourceConfig("metrics", "response_id", _parse_metrics),
    "alert_webhooks": _SourceConfig("webhooks", "delivery_id", _parse_webhooks),
}
RAW_TABLES = list(_SOURCES)

# These feeds are ordered by body arrival time, so the raw feed's heartbeats also apply to them.
_ARRIVAL_TIME_FEEDS = ("log_lines", "alert_webhooks")


class BodyAuditTable:
    """Audit table of all received bodies. Each batch appends partial per-body statistics, which are aggregated on read."""

    def __init__(self, spark: SparkSession, output: str):
        names = (source.name for source in _SOURCES.values())
        self.parts = {
            name: AppendTable(spark, f"{output}/account/{name}", _AUDIT_SCHEMA)
            for name in names
        }

    def read(self) -> DataFrame:
        """Return one row per ``feed`` and ``body_id``, with an ``outcome`` of 'failed', 'empty' or 'ok'."""
        audit_dfs = (
            table.read().withColumn("feed", F.lit(name))
            for name, table in self.parts.items()
        )
        outcome_expr = "case when failed then 'failed' when records = 0 then 'empty' else 'ok' end as outcome"
        totals = _aggregate_audit_entries(
            reduce(DataFrame.union, audit_dfs), "feed", "body_id"
        )
        return totals.selectExpr(
            "feed", "body_id", "copies", outcome_expr, "records", "first_ts", "last_ts"
        )


def take_in(service: StreamingService, *feeds: RawFeed) -> BodyAuditTable:
    """Deduplicate and parse incoming bodies, using one streaming query per raw feed."""
    audit_table = BodyAuditTable(service.spark, service.output)
    for feed in feeds:
        source = _SOURCES[feed.table]
        deduplicator = StreamDeduplicator(
            service, source.name, source.key, feed.arrival
        )
        batch_handler = partial(
            _ingest_batch, service, source, deduplicator, audit_table.parts[source.name]
        )
        service.each_result(
            deduplicator.sightings(feed.rows_and_heartbeats), source.name, batch_handler
        )
    return audit_table


def _ingest_batch(
    service: StreamingService,
    source: _SourceConfig,
    repeats: StreamDeduplicator,
    account: AppendTable,
    batch: DataFrame,
    batch_id: int,
) -> None:
    bodies = repeats.settle(batch, batch_id).filter(F.isnotnull(source.key))
    parsed = source.parse(
        bodies.filter("is_first").drop("heartbeat", "unreadable", "copies", "is_first")
    )
    errors = parsed.faults.toDF("body_id", "reason", "raw_text", "failed")
    corrupt_records = batch.filter("unreadable is not null").selectExpr(
        "null", "'unreadable_envelope'", "unreadable", "true"
    )
    quarantine = AppendTable(
        service.spark, f"{service.output}/quarantine/{source.name}", _QUARANTINE_SCHEMA
    )
    audit_entries = [
        bodies.selectExpr(f"{source.key} as body_id", "copies", "0L as records"),
        parsed.records.selectExpr(
            f"{source.key} as body_id",
            "1L as records",
            "ts as first_ts",
            "ts as last_ts",
        ),
        errors.select("body_id", "failed"),
    ]
    audit_entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), audit_entries
    )

    def publish_to_feed(table: str, rows: DataFrame) -> None:
        if table in _ARRIVAL_TIME_FEEDS:
            rows = rows.unionByName(
                batch.select("heartbeat").dropna(), allowMissingColumns=True
            )
        publish_batch(rows, f"{service.output}/feeds/{table}", batch_id)

    write_in_parallel(
        service.spark,
        lambda: quarantine.append(errors.union(corrupt_records), batch_id),
        lambda: account.append(
            _aggregate_audit_entries(audit_entries, "body_id"), batch_id
        ),
        *(
            partial(publish_to_feed, table, rows)
            for table, rows in parsed.feeds.items()
        ),
    )


def _aggregate_audit_entries(entries: DataFrame, *keys: str) -> DataFrame:
    aggregations = {
        "copies": F.sum,
        "failed": F.max,
        "records": F.sum,
        "first_ts": F.min,
        "last_ts": F.max,
    }
    return entries.groupBy(*keys).agg(
        *(agg_func(name).alias(name) for name, agg_func in aggregations.items())
    )
