"""Log report jobs and queries for individual report sections. A detailed report covers one host and hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tocsin.functions.clock import epoch_nanos
from tocsin.functions.issues import Patterns, with_flags, with_severity
from tocsin.jobs.log_reports import write_basic_report, write_detailed_report
from tocsin.operators import report_sections as sections
from tocsin.operators.forest import ForestModel
from tocsin.operators.isolation import CONTAMINATION
from tocsin.operators.log_anomalies import (
    BASIC_FEATURES,
    DETAILED_FEATURES,
    score_reports,
    with_detailed_features,
)
from tocsin.operators.log_lines import (
    CONTAINER_KEYS,
    REPORT_KEYS,
    clean_lines,
    filter_lines,
    with_report_hour,
)
from tocsin.plans.inputs import log_responses, load_log_table, resolve_output_folder
from tocsin.scratch import materialize
from tocsin.sources.log_responses import ENTRY_KEY
from tocsin.sources.tables import load, read_settings

_FEATURE_INPUT_COLUMNS = [*CONTAINER_KEYS, "ts_ns", "message", "message_length"]
_SCORED_LINE_COLUMNS = [
    *REPORT_KEYS,
    "container",
    "ts_ns",
    "message",
    *DETAILED_FEATURES[:4],
    "score",
]


def _load_logs_with_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_severity(with_flags(with_report_hour(load_log_table(spark, data_dir))))


def _scored(
    spark: SparkSession, data_dir: str, *extra: str, all_flags: bool = False
) -> DataFrame:
    return score_reports(
        load_log_table(spark, data_dir).select(*_FEATURE_INPUT_COLUMNS, *extra),
        all_flags=all_flags,
    )


def detailed_log_report_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    host: str | None = None,
    since: datetime | None = None,
    until: datetime | None = None,
    contamination: float = CONTAMINATION,
    patterns: Patterns | None = None,
) -> DataFrame:
    """Write a detailed report per host and hour, with its sections and a CSV of all lines; return the report headers.

    ``patterns`` adds or overrides regular expressions by flag name.
    """
    time_range = since and epoch_nanos(since), until and epoch_nanos(until)
    lines = clean_lines(
        filter_lines(load(spark, data_dir, "log_lines"), host, *time_range)
    )
    return write_detailed_report(
        lines, resolve_output_folder(spark, output), contamination, patterns
    )["header"]


def pattern_edit_job(
    spark: SparkSession, data_dir: str, *, patterns_file: str, output: str | None = None
) -> DataFrame:
    """Regenerate all detailed reports with issue pattern overrides, and return each one's match and severity changes.

    ``patterns_file`` contains a JSON object mapping flag names to regular expressions. A new name adds a flag that
    does not affect line severity.
    """
    pattern_overrides = read_settings(spark, patterns_file)
    if not pattern_overrides or not isinstance(pattern_overrides, dict):
        raise ValueError(
            f"{patterns_file} must hold a JSON object with at least one pattern"
        )
    return write_detailed_report(
        load_log_table(spark, data_dir),
        resolve_output_folder(spark, output),
        edits=pattern_overrides,
    )["pattern_edits"]


def basic_log_report_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    csv_output: str | None = None,
    contamination: float = CONTAMINATION,
    json_files: bool = False,
) -> DataFrame:
    """Write a basic report per log store response, and return all lines scored by length and error keywords."""
    responses = log_responses(spark, data_dir, json_files)
    scored_lines = write_basic_report(
        responses, resolve_output_folder(spark, output), contamination, csv_output
    )["scored_lines"]
    prediction_columns = ["score", "is_anomaly", "anomaly_score", "status"]
    return scored_lines.select(
        *ENTRY_KEY,
        "container",
        "source",
        "ts",
        "message",
        *BASIC_FEATURES,
        *prediction_columns,
    )


def log_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all lines with one isolation forest per host and hour, and flag the most anomalous 5%."""
    return _scored(spark, data_dir).select(
        *_SCORED_LINE_COLUMNS, "is_anomaly", "anomaly_score"
    )


def fleet_forest_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Train, save and apply one fleet-wide isolation forest so that line scores are comparable across hosts."""
    model_path = f"{resolve_output_folder(spark, output)}/model"
    lines = materialize(
        with_detailed_features(
            load_log_table(spark, data_dir).select(_FEATURE_INPUT_COLUMNS)
        )
    )
    ForestModel.fit(lines, DETAILED_FEATURES, contamination, interpolate=False).save(
        spark, model_path
    )
    return (
        ForestModel.load(spark, model_path)
        .score(lines)
        .select(*_SCORED_LINE_COLUMNS, "cutoff", "is_anomaly")
    )


def severity_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each report's lines by severity."""
    return sections.severity_breakdown(_load_logs_with_severity(spark, data_dir))


def top_repeated_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent high-severity messages per report."""
    return sections.top_repeated_errors(_load_logs_with_severity(spark, data_dir))


def network_failures_by_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each report's containers by number of connection, route and TCP failures."""
    return sections.network_failures(_load_logs_with_severity(spark, data_dir))


def failing_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent addresses in each report's network failures, to identify unreachable endpoints."""
    return sections.failing_endpoints(_load_logs_with_severity(spark, data_dir))


def exceptions_by_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each report's containers by number of exception and traceback lines."""
    return sections.rank_containers_by_exceptions(
        _load_logs_with_severity(spark, data_dir)
    )


def exception_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each exception type in each report's exception lines."""
    return sections.exception_types(_load_logs_with_severity(spark, data_dir))


def burst_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 largest bursts per report (more than 50 lines from one container in 10 seconds)."""
    return sections.get_top_bursts(with_report_hour(load_log_table(spark, data_dir)))


def anomalies_by_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each report's anomalous lines by container."""
    return sections.anomalies_by_container(_scored(spark, data_dir))


def anomaly_pattern_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issue pattern matches among each report's anomalous lines."""
    return sections.pattern_hits(_scored(spark, data_dir, all_flags=True))


def anomaly_line_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's anomalous lines by container and time, formatted for display."""
    return sections.build_anomaly_listing(_scored(spark, data_dir, "source"))
