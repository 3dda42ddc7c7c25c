"""Time series queries and checks computed directly from scraped samples, without a metric store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tocsin.functions.numbers import TOLERANCE
from tocsin.jobs.alert_handling import AlertHandler, EnrichmentContext
from tocsin.operators import raw_checks, series
from tocsin.operators.cooldown import apply_cooldown
from tocsin.operators.declared_checks import DeclaredChecks, summarize_unmatched_series
from tocsin.operators.detectors import CHECK_KEYS, READING_COLUMNS, join_check_catalogue
from tocsin.operators.log_context import ERROR_KEYWORDS
from tocsin.operators.routing import DEFAULT_ON_CALL
from tocsin.operators.skew import split_skewed_groups
from tocsin.plans.inputs import resolve_output_folder, surroundings
from tocsin.scratch import materialize
from tocsin.sinks.tables import SnapshotTable
from tocsin.sources.tables import SCHEMAS, load, read_settings, repartition_small_scan


def _load_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metric_samples")


def _load_finite_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.select_finite_samples(
        repartition_small_scan(_load_metric_samples(spark, data_dir), "ts")
    )


def clean_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate scraped samples to one finite value per series and timestamp, ignoring label order."""
    return series.deduplicate_samples(_load_finite_samples(spark, data_dir))


def latest_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value of each series."""
    return series.get_latest_samples(_load_finite_samples(spark, data_dir))


def series_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to 1-minute intervals to align series with different scrape times."""
    return series.resample(_load_finite_samples(spark, data_dir))


def counter_rates(
    spark: SparkSession, data_dir: str, *, minutes: int = series.RATE_MINUTES
) -> DataFrame:
    """Compute per-second rates for all counters over a sliding window, handling counter resets."""
    return series.compute_counter_windows(
        raw_checks.select_counters(_load_finite_samples(spark, data_dir)), minutes
    )


def cpu_usage_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU usage per site and minute from CPU time counters."""
    return raw_checks.compute_cpu_usage(_load_metric_samples(spark, data_dir))


def memory_disk_used_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute memory and root volume usage percentages from the free and total byte gauges."""
    return raw_checks.used_percent(_load_metric_samples(spark, data_dir))


def http_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the HTTP 5xx error rate per site and minute from request counters."""
    return raw_checks.compute_http_errors(_load_metric_samples(spark, data_dir))


def http_latency_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute p99 request latency per minute from histogram buckets."""
    return raw_checks.compute_http_latency(_load_metric_samples(spark, data_dir))


def pod_restart_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pod's restarts over a 1-hour window that slides every minute, to detect crash loops."""
    return raw_checks.pod_restarts(_load_metric_samples(spark, data_dir))


def _write_results_and_get_alerts(
    values: DataFrame, checks: DataFrame, problems: DataFrame, output: str
) -> DataFrame:
    """Write ``check_readings`` and ``check_problems``, and return the breaches not suppressed by the cooldown."""
    readings_table = SnapshotTable(
        values.sparkSession, f"{output}/check_readings", SCHEMAS["check_readings"]
    )
    readings_table.replace(values.select(READING_COLUMNS))
    reported_metric_ids = (
        readings_table.read()
        .select("metric_id")
        .union(problems.select("metric_id"))
        .distinct()
    )
    checks_without_values = checks.join(
        reported_metric_ids, "metric_id", "anti"
    ).selectExpr("metric_id", "'gives no values'")
    SnapshotTable(values.sparkSession, f"{output}/check_problems").replace(
        problems.union(checks_without_values)
    )
    breaches = join_check_catalogue(readings_table.read(), checks).filter(
        f"nanvl(value - threshold, 0) > {TOLERANCE}"
    )
    return apply_cooldown(split_skewed_groups(breaches, CHECK_KEYS))


def checks_from_raw_samples(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Evaluate the standard checks on scraped samples, store the readings, and raise alerts with a cooldown.

    Catalogued checks that have no formula or produce no values are recorded in ``check_problems``.
    """
    checks = load(spark, data_dir, "metric_checks")
    values = raw_checks.compute_check_readings(_load_metric_samples(spark, data_dir))
    unsupported_checks = checks.filter(~checks["metric_id"].isin(*raw_checks.FORMULAS))
    problems = unsupported_checks.selectExpr("metric_id", "'has no formula' as problem")
    return _write_results_and_get_alerts(
        values, checks, problems, resolve_output_folder(spark, output)
    ).drop("metric_desc")


def _run_declared_checks(
    samples: DataFrame, definitions_file: str, output: str, context: EnrichmentContext
) -> tuple[DataFrame, DataFrame]:
    """Evaluate the declared checks and handle their alerts. Return all values and the per-series formula results."""
    spark = samples.sparkSession
    declared_checks = DeclaredChecks(spark, read_settings(spark, definitions_file))
    alert_handler = AlertHandler(spark, output)
    formula_results = materialize(declared_checks.formula_results(samples))
    SnapshotTable(spark, f"{output}/unmatched_series").replace(
        summarize_unmatched_series(formula_results)
    )
    values = materialize(declared_checks.values(samples, formula_results))
    alerts = _write_results_and_get_alerts(
        values, declared_checks.catalogue, declared_checks.problems, output
    )
    alert_handler.handle_check_alerts(
        alerts.selectExpr("*", "'static' as detected_by"), context
    )
    values_with_alerts = values.join(
        alert_handler.alerts.read().select(*CHECK_KEYS, "ts", "log_count"),
        [*CHECK_KEYS, "ts"],
        "left",
    )
    return (
        values_with_alerts.selectExpr(
            *values.columns, "log_count is not null as alerted", "log_count"
        ),
        formula_results,
    )


def declared_check_job(
    spark: SparkSession,
    data_dir: str,
    *,
    definitions_file: str,
    output: str | None = None,
    catalogues: str | None = None,
    on_call: str = DEFAULT_ON_CALL,
    keywords: Sequence[str] = ERROR_KEYWORDS,
    links: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the checks defined in a file, and queue an email with log lines and root cause for each alert.

    The file contains a JSON list of definitions; see ``operators.declared_checks``. Definitions that are invalid or
    produce no values are recorded in ``check_problems`` without failing the job. Returns all values with an
    ``alerted`` flag.
    """
    context = surroundings(
        spark, data_dir, catalogues, on_call=on_call, keywords=keywords, links=links
    )
    values, _ = _run_declared_checks(
        _load_metric_samples(spark, data_dir),
        definitions_file,
        resolve_output_folder(spark, output),
        context,
    )
    return values


def formula_check_job(
    spark: SparkSession,
    data_dir: str,
    *,
    definitions_file: str,
    output: str | None = None,
    catalogues: str | None = None,
    on_call: str = DEFAULT_ON_CALL,
    keywords: Sequence[str] = ERROR_KEYWORDS,
    links: Sequence[str] = (),
) -> DataFrame:
    """Evaluate the metric ratio and quantile checks defined in a file, and return the per-series results.

    Writes the same tables and queues the same emails as ``declared_check_job``. Series without a unique matching
    series are recorded in ``unmatched_series``.
    """
    context = surroundings(
        spark, data_dir, catalogues, on_call=on_call, keywords=keywords, links=links
    )
    _, formula_results = _run_declared_checks(
        _load_metric_samples(spark, data_dir),
        definitions_file,
        resolve_output_folder(spark, output),
        context,
    )
    return formula_results
