"""Queries for classifying, searching and summarizing log lines."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import HOUR
from tocsin.functions.issues import (
    Patterns,
    apply_pattern_overrides,
    with_flags,
    with_severity,
)
from tocsin.functions.labels import LabelMatcher
from tocsin.functions.text import or_default
from tocsin.operators import log_lines, sketches
from tocsin.operators.log_anomalies import with_frequency_counts
from tocsin.operators.log_lines import CONTAINER_KEYS, REPORT_KEYS
from tocsin.plans.inputs import load_log_table
from tocsin.sources.tables import load

LINE_COLUMNS = [*CONTAINER_KEYS, "ts_ns", "message"]

# Stream selector for a dashboard's error panel: stderr from production containers.
ERROR_PANEL_MATCHERS = (
    LabelMatcher("source", "=", "stderr"),
    LabelMatcher("env", "!=", "stage"),
    LabelMatcher("job", "=~", "containers|prod/.*"),
)


def log_issue_flags(
    spark: SparkSession, data_dir: str, *, patterns: Patterns | None = None
) -> DataFrame:
    """Add flags for 15 issue types to each line. ``patterns`` adds or overrides regular expressions by flag name."""
    return with_flags(
        load_log_table(spark, data_dir).select(LINE_COLUMNS),
        apply_pattern_overrides(spark, patterns or {}),
    )


def log_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each line a severity from INFO to CRITICAL based on its issue flags."""
    return with_severity(with_flags(load_log_table(spark, data_dir))).select(
        *LINE_COLUMNS, "severity", "severity_score"
    )


def log_line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-line features: message length, burst size and hourly repeat count within the container."""
    features = with_frequency_counts(
        load_log_table(spark, data_dir).select(*LINE_COLUMNS, "message_length")
    )
    return features.select(
        *REPORT_KEYS,
        *LINE_COLUMNS[1:],
        "message_length",
        "time_bucket",
        "burst_count",
        "msg_repeat_count",
    )


def log_error_search(
    spark: SparkSession,
    data_dir: str,
    *,
    matchers: Sequence[LabelMatcher] = ERROR_PANEL_MATCHERS,
    text: str = "(?i)error|exception",
) -> DataFrame:
    """Search lines by label matchers and a regular expression. The defaults match a dashboard's error panel."""
    return log_lines.search(load(spark, data_dir, "log_lines"), matchers, text).select(
        "site",
        or_default("host").alias("host"),
        or_default("container_name").alias("container"),
        F.col("labels")["job"].alias("job"),
        "ts_ns",
        "message",
    )


def log_lookback_fetch(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime | None = None,
    lookback_seconds: int = HOUR,
    limit: int = 1000,
    host: str | None = None,
) -> DataFrame:
    """Return the latest ``limit`` lines per host in the lookback window, with the line count before truncation."""
    recent_lines = log_lines.fetch_recent(
        load(spark, data_dir, "log_lines"), now, lookback_seconds, limit, host
    )
    return recent_lines.select(
        "host", "place", "container", "source", "ts_ns", "message", "lines_in_range"
    )


def container_log_tail(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the latest ``limit`` lines per container as a starting point for troubleshooting."""
    return log_lines.get_latest_container_lines(
        load_log_table(spark, data_dir), limit
    ).select(*CONTAINER_KEYS, "place", "ts_ns", "message")


def log_volume_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each container's lines per second over a 5-minute window that slides every minute."""
    return log_lines.compute_volume_rate(load_log_table(spark, data_dir))


def approx_distinct_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct container and message counts per site and hour, without shuffling message text."""
    return sketches.estimate_distinct_sources(
        log_lines.with_report_hour(load_log_table(spark, data_dir))
    )


def approx_top_errors(
    spark: SparkSession, data_dir: str, *, share: float = 0.005
) -> DataFrame:
    """Find messages that account for at least ``share`` of fleet-wide high-severity lines, in a single pass."""
    return sketches.estimate_frequent_errors(
        with_severity(with_flags(load_log_table(spark, data_dir))), share
    )
