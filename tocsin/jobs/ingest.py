"""Ingestion of raw exports and responses into tables, with a quarantine for invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import HOUR, NANOS_PER_SECOND, floor_div, utc_date
from tocsin.operators.log_lines import clean_lines
from tocsin.scratch import cached
from tocsin.session import UNSORTED_WRITE_SETTINGS, changed_settings
from tocsin.sinks.tables import (
    AppendTable,
    SnapshotTable,
    UpsertTable,
    write_in_parallel,
)
from tocsin.sources import log_responses, metric_responses, webhooks

RESPONSE_KEY = ["response_id"]
DELIVERY_KEY = ["delivery_id"]

ARCHIVE_KEY = ["host", "container", "source", "compose_service", "ts_ns", "message"]
HISTORY_KEY = ["site", "metric_id", "series", "ts"]

_FETCHED_LINES_SCHEMA = (
    "response_id bigint, stream_index int, entry_index int, host string, container string, source string, "
    "compose_service string, ts_ns bigint, ts timestamp, message string, date date"
)


def store_log_table(raw_lines: DataFrame, output: str) -> SnapshotTable:
    """Clean exported log lines and overwrite the ``lines`` table, partitioned by date."""
    table = SnapshotTable(raw_lines.sparkSession, f"{output}/lines")
    with changed_settings(raw_lines.sparkSession, UNSORTED_WRITE_SETTINGS):
        table.replace(
            clean_lines(raw_lines).withColumn("date", utc_date("ts")),
            partition_by=["date"],
        )
    return table


def get_fetched_lines_table(spark: SparkSession, output: str) -> AppendTable:
    """Return the table that ``store_log_responses`` appends to."""
    return AppendTable(spark, f"{output}/lines", _FETCHED_LINES_SCHEMA)


def store_log_responses(
    responses: DataFrame, output: str, batch_id: int | None = None
) -> AppendTable:
    """Append valid log lines to ``lines``, partitioned by date, and rejected entries to ``quarantine``."""
    spark = responses.sparkSession
    table = get_fetched_lines_table(spark, output)
    quarantine = AppendTable(spark, f"{output}/quarantine")
    with cached(log_responses.flatten_responses(responses)) as entries:
        lines = log_responses.select_valid_lines(entries).withColumn(
            "date", utc_date("ts")
        )
        write_in_parallel(
            spark,
            lambda: table.append_once(lines, RESPONSE_KEY, batch_id, ["date"]),
            lambda: quarantine.append_once(
                log_responses.select_rejected_entries(entries), RESPONSE_KEY, batch_id
            ),
        )
    return table


def store_instant_responses(responses: DataFrame, output: str) -> AppendTable:
    """Append all instant responses to ``outcomes``, valid ones to ``readings`` and failed ones to ``quarantine``."""
    spark = responses.sparkSession
    outcomes, readings, quarantine = (
        AppendTable(spark, f"{output}/{name}")
        for name in ("outcomes", "readings", "quarantine")
    )
    with cached(metric_responses.parse_responses(responses, "instant")) as parsed:
        results = metric_responses.extract_instant_readings(parsed)
        valid_readings = results.filter("outcome = 'ok'").select(
            "site", "metric_id", "ts", "value", *RESPONSE_KEY
        )
        write_in_parallel(
            spark,
            lambda: outcomes.append_once(results, RESPONSE_KEY),
            lambda: readings.append_once(valid_readings, RESPONSE_KEY),
            lambda: quarantine.append_once(
                metric_responses.select_failed_responses(parsed), RESPONSE_KEY
            ),
        )
    return outcomes


def store_range_responses(responses: DataFrame, output: str) -> AppendTable:
    """Append data points from range responses to ``points``, and failed responses to ``quarantine``."""
    spark = responses.sparkSession
    points = AppendTable(spark, f"{output}/points")
    quarantine = AppendTable(spark, f"{output}/quarantine")
    with cached(metric_responses.parse_responses(responses, "range")) as parsed:
        write_in_parallel(
            spark,
            lambda: points.append_once(
                metric_responses.extract_range_points(parsed), RESPONSE_KEY
            ),
            lambda: quarantine.append_once(
                metric_responses.select_failed_responses(parsed), RESPONSE_KEY
            ),
        )
    return points


def record_deliveries(
    deliveries: DataFrame, output: str, batch_id: int | None = None
) -> None:
    """Append each parsed delivery's firing alert count to ``deliveries``, and invalid deliveries to ``quarantine``."""
    spark = deliveries.sparkSession
    table = AppendTable(spark, f"{output}/deliveries")
    quarantine = AppendTable(spark, f"{output}/quarantine")
    write_in_parallel(
        spark,
        lambda: table.append_once(
            webhooks.count_firing_alerts(deliveries), DELIVERY_KEY, batch_id
        ),
        lambda: quarantine.append_once(
            webhooks.select_invalid_deliveries(deliveries), DELIVERY_KEY, batch_id
        ),
    )


def store_webhooks(webhook_requests: DataFrame, output: str) -> AppendTable:
    """Append firing alerts from webhook requests to ``firing_alerts``, and record the deliveries."""
    spark = webhook_requests.sparkSession
    table = AppendTable(spark, f"{output}/firing_alerts")
    with cached(webhooks.parse_deliveries(webhook_requests)) as deliveries:
        write_in_parallel(
            spark,
            lambda: table.append_once(webhooks.firing_alerts(deliveries), DELIVERY_KEY),
            lambda: record_deliveries(deliveries, output),
        )
    return table


def merge_into_archive(responses: DataFrame, archive: UpsertTable) -> None:
    """Deduplicate and upsert log lines, tracking when each was first and last fetched."""
    lines = log_responses.select_valid_lines(
        log_responses.flatten_responses(responses), "fetched_at"
    )
    archive.upsert(
        lines.selectExpr(
            *ARCHIVE_KEY,
            "fetched_at as first_fetched_at",
            "fetched_at as last_fetched_at",
        ),
        epoch_hour=floor_div("ts_ns", HOUR * NANOS_PER_SECOND),
        merge=lambda df: df.groupBy(*ARCHIVE_KEY).agg(
            F.min("first_fetched_at").alias("first_fetched_at"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        ),
    )


def merge_into_history(responses: DataFrame, history: UpsertTable) -> None:
    """Upsert the latest fetched value of each point. Fetch metadata is kept so a late load can't undo a correction."""
    points = metric_responses.extract_range_points(
        metric_responses.parse_responses(responses, "range")
    )
    latest_point = F.max(
        F.struct("fetched_at", "response_id", "series_index", "point_index", "value")
    ).alias("winner")
    history.upsert(
        points.filter("ts is not null and value is not null"),
        epoch_hour=floor_div("unix_seconds(ts)", HOUR),
        merge=lambda df: df.groupBy(*HISTORY_KEY)
        .agg(latest_point)
        .select(*HISTORY_KEY, "winner.*"),
    )
