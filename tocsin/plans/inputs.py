"""Input loading and setup helpers shared by several queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tocsin.jobs.alert_handling import EnrichmentContext
from tocsin.operators.log_lines import clean_lines
from tocsin.scratch import new_scratch_path
from tocsin.sources.new_files import NewFiles
from tocsin.sources.tables import (
    load,
    read_response_files,
    repartition_small_scan,
    table_path,
)
from tocsin.sources.webhooks import firing_alerts, parse_deliveries


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch path."""
    return output or new_scratch_path(spark, "output")


@contextmanager
def new_rows(
    spark: SparkSession, data_dir: str, table: str, output: str | None, purpose: str
) -> Iterator[DataFrame]:
    """Yield rows from a table's files not yet processed into ``output`` for ``purpose``; some rows may be replayed.

    Files are marked as processed only after the block succeeds. Without ``output``, the whole table is read.
    """
    new_files = output and NewFiles(
        spark, table_path(data_dir, table), f"{output}/taken/{purpose}"
    )
    df = load(spark, data_dir, table)
    yield new_files.rows_of(df) if new_files else df
    if new_files:
        new_files.mark_seen()


def load_log_table(
    spark: SparkSession, data_dir: str, repartition: bool = False
) -> DataFrame:
    """Load and clean the log lines. Set ``repartition`` to parallelize a small scan before expensive per-row work."""
    raw_lines = load(spark, data_dir, "log_lines")
    return clean_lines(
        repartition_small_scan(raw_lines, "ts_ns") if repartition else raw_lines
    )


def log_responses(
    spark: SparkSession, data_dir: str, json_files: bool = False
) -> DataFrame:
    """Load log store responses from their table or, if ``json_files`` is set, from JSON files in ``data_dir``."""
    responses = (
        read_response_files(spark, data_dir)
        if json_files
        else load(spark, data_dir, "log_responses")
    )
    return repartition_small_scan(responses, "response_id")


def metric_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metric store responses table."""
    return repartition_small_scan(
        load(spark, data_dir, "metric_responses"), "response_id"
    )


def load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw poll results for all checks."""
    return load(spark, data_dir, "check_readings")


def load_webhook_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the firing alerts from all webhook deliveries."""
    return firing_alerts(parse_deliveries(load(spark, data_dir, "alert_webhooks")))


def surroundings(
    spark: SparkSession,
    data_dir: str,
    catalogues: str | None,
    recorded_replies: bool = False,
    **choices,
) -> EnrichmentContext:
    """Load the current logs and catalogues used to enrich and route alerts.

    ``choices`` supplies the remaining fields of ``EnrichmentContext``.
    """
    return EnrichmentContext(
        exported_lines=load(spark, data_dir, "log_lines"),
        rules=load(spark, catalogues or data_dir, "rca_rules"),
        owners=load(spark, catalogues or data_dir, "service_owners"),
        recorded_replies=(
            load(spark, data_dir, "model_replies") if recorded_replies else None
        ),
        **choices,
    )
