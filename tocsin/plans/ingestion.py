"""Ingestion of raw exports, responses and webhook deliveries into tables.

Jobs that ingest a response or delivery table are incremental: a rerun with the same ``output`` parses only new files.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.jobs import ingest
from tocsin.jobs.log_alerting import report_corrupt_states
from tocsin.operators.status import summarize_fetch_health
from tocsin.plans import inputs
from tocsin.plans.inputs import new_rows, resolve_output_folder
from tocsin.sinks.tables import UpsertTable
from tocsin.sources import log_responses, metric_responses
from tocsin.sources.run_states import state_entries
from tocsin.sources.tables import compute_equal_periods, load, repartition_small_scan


def clean_log_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Normalise exported lines into the date-partitioned log table used by reports and alerts."""
    return (
        ingest.store_log_table(
            load(spark, data_dir, "log_lines"), resolve_output_folder(spark, output)
        )
        .read()
        .drop("date")
    )


def ingest_log_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    json_files: bool = False,
) -> DataFrame:
    """Flatten log store responses into one row per line, quarantining failed responses and invalid entries."""
    output_dir = resolve_output_folder(spark, output)
    if json_files:
        return (
            ingest.store_log_responses(
                inputs.log_responses(spark, data_dir, json_files), output_dir
            )
            .read()
            .drop("date")
        )
    with new_rows(spark, data_dir, "log_responses", output, "lines") as responses:
        return (
            ingest.store_log_responses(
                repartition_small_scan(responses, "response_id"), output_dir
            )
            .read()
            .drop("date")
        )


def ingest_instant_metrics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse each instant query response into one metric reading, distinguishing failures from empty results."""
    with new_rows(spark, data_dir, "metric_responses", output, "readings") as responses:
        return ingest.store_instant_responses(
            repartition_small_scan(responses, "response_id"),
            resolve_output_folder(spark, output),
        ).read()


def instant_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every series in each instant query response, to reveal instances missed by reading only the first."""
    parsed = metric_responses.parse_responses(
        inputs.metric_responses(spark, data_dir), "instant"
    )
    return metric_responses.extract_instant_points(parsed)


def ingest_range_metrics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flatten a metric store's range query responses into one row per series and data point."""
    with new_rows(spark, data_dir, "metric_responses", output, "points") as responses:
        points = ingest.store_range_responses(
            repartition_small_scan(responses, "response_id"),
            resolve_output_folder(spark, output),
        )
    return points.read().drop("fetched_at")


def ingest_alert_webhooks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest firing alerts from both webhook payload formats into one table, deduplicating repeated deliveries."""
    with new_rows(
        spark, data_dir, "alert_webhooks", output, "firing_alerts"
    ) as deliveries:
        return ingest.store_webhooks(
            deliveries, resolve_output_folder(spark, output)
        ).read()


def load_run_states(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse each host's state document into keyed entries, and report hosts whose document is corrupt."""
    run_states = load(spark, data_dir, "run_states")
    report_corrupt_states(run_states, resolve_output_folder(spark, output))
    return state_entries(run_states)


def _split_into_batches(responses: DataFrame, loads: int) -> list[DataFrame]:
    """Split responses into ``loads`` batches that cover equal ``fetched_at`` intervals."""
    origin, interval = compute_equal_periods(responses, "fetched_at", loads)
    boundaries = [
        F.timestamp_micros(F.lit(origin + i * interval)) for i in range(loads + 1)
    ]
    responses, fetched_at = repartition_small_scan(responses, "response_id"), F.col(
        "fetched_at"
    )
    return [
        responses.filter((start <= fetched_at) & (fetched_at < end))
        for start, end in pairwise(boundaries)
    ]


def merge_log_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Merge overlapping log fetches into a deduplicated archive, one batch at a time."""
    archive = UpsertTable(spark, f"{resolve_output_folder(spark, output)}/log_archive")
    with new_rows(spark, data_dir, "log_responses", output, "log_archive") as responses:
        for batch in _split_into_batches(responses, loads):
            ingest.merge_into_archive(batch, archive)
    return archive.read()


def upsert_metric_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None, loads: int = 3
) -> DataFrame:
    """Upsert overlapping range responses into the metric history in batches; later responses overwrite earlier ones."""
    history = UpsertTable(
        spark, f"{resolve_output_folder(spark, output)}/metric_history"
    )
    with new_rows(
        spark, data_dir, "metric_responses", output, "metric_history"
    ) as responses:
        for batch in _split_into_batches(responses, loads):
            ingest.merge_into_history(batch, history)
    return history.read().select(
        *ingest.HISTORY_KEY, "value", "response_id", "fetched_at"
    )


def store_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the health of each host's log store and each site's metric store; an outage masks all other problems."""
    logs = log_responses.parse_responses(inputs.log_responses(spark, data_dir))
    metrics = metric_responses.parse_responses(inputs.metric_responses(spark, data_dir))
    fetch_cols = ["fetched_at", "response_id"]
    log_fetches = logs.selectExpr(
        "'logs' as store",
        "host as target",
        *fetch_cols,
        "failure is not null as failed",
    )
    metric_fetches = metrics.selectExpr(
        "'metrics' as store",
        "site as target",
        *fetch_cols,
        "reason is not null as failed",
    )
    return summarize_fetch_health(log_fetches.unionByName(metric_fetches))
