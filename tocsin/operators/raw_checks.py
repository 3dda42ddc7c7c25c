"""The standard checks, computed from scraped samples so that no metric store is needed.

Checks that also support streaming are split into two steps: selecting the samples and aggregating their rates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.labels import LabelMatcher, format_labels
from tocsin.functions.numbers import is_finite, parse_number
from tocsin.functions.text import lookup
from tocsin.operators.detectors import CHECK_KEYS
from tocsin.operators.series import (
    compute_counter_windows,
    select_finite_samples,
    histogram_quantile,
    resample,
)
from tocsin.operators.skew import choose_partition_count

# Standard exporter metrics used by the checks.
CPU_SECONDS = "node_cpu_seconds_total"
HTTP_REQUESTS = "http_requests_total"
HTTP_DURATION_BUCKETS = "http_request_duration_seconds_bucket"
POD_RESTARTS = "kube_pod_container_status_restarts_total"
DB_CONNECTIONS = "pg_stat_database_numbackends"
QUEUE_READY = "queue_messages_ready"

# Free-space and total-space gauges, mapped to the check that uses them.
FREE_BYTES_GAUGES = {
    "node_memory_MemAvailable_bytes": "memory_high",
    "node_filesystem_free_bytes": "disk_usage",
}
TOTAL_BYTES_GAUGES = {
    "node_memory_MemTotal_bytes": "memory_high",
    "node_filesystem_size_bytes": "disk_usage",
}


def select_metric(
    scraped: DataFrame, metric: str, *matchers: LabelMatcher
) -> DataFrame:
    """Select the scraped rows of one metric whose labels satisfy all matchers."""
    selected = scraped.filter(F.col("metric") == metric)
    for matcher in matchers:
        selected = selected.filter(matcher.holds_for(F.col("labels")[matcher.label]))
    return selected


def select_counters(samples: DataFrame) -> DataFrame:
    """Select counter samples, identified by their conventional metric name suffixes."""
    return samples.filter("endswith(metric, '_total') or endswith(metric, '_bucket')")


def compute_cpu_usage(scraped: DataFrame) -> DataFrame:
    """Compute the mean rate of all non-idle CPU modes per site and minute, as a percentage."""
    non_idle_samples = select_finite_samples(
        select_metric(scraped, CPU_SECONDS, LabelMatcher("mode", "!=", "idle"))
    )
    by_site = compute_counter_windows(non_idle_samples).groupBy("site", "window_end")
    return by_site.agg(
        F.count("*").alias("series_count"), F.expr("100 * avg(rate) as cpu_percent")
    )


def used_percent(scraped: DataFrame) -> DataFrame:
    """Compute memory and root volume usage per scrape. One aggregation pairs the free and total gauges to avoid a join."""
    check_by_gauge = {**FREE_BYTES_GAUGES, **TOTAL_BYTES_GAUGES}
    gauges = (
        select_finite_samples(
            scraped.filter(F.col("metric").isin(*check_by_gauge)), ["mountpoint"]
        )
        .withColumn("metric_id", lookup("metric", check_by_gauge))
        .filter("metric_id <> 'disk_usage' or mountpoint = '/'")
    )
    is_free = F.col("metric").isin(*FREE_BYTES_GAUGES)
    scrape_keys = [*CHECK_KEYS, "series", "ts"]
    repartitioned = gauges.repartition(choose_partition_count(gauges), *scrape_keys)
    pairs = repartitioned.groupBy(*scrape_keys).agg(
        F.max(F.when(is_free, F.col("value"))).alias("free"),
        F.max(F.when(~is_free, F.col("value"))).alias("total"),
    )
    complete_pairs = pairs.filter("free is not null and total is not null")
    return complete_pairs.selectExpr(
        *CHECK_KEYS,
        "series",
        "ts",
        "(1 - try_divide(free, total)) * 100 as used_percent",
    )


def request_samples(scraped: DataFrame) -> DataFrame:
    """Select the HTTP request samples whose rates are the input to ``error_share``."""
    return select_finite_samples(select_metric(scraped, HTTP_REQUESTS), ["status"])


def error_share(rates: DataFrame) -> DataFrame:
    """Compute the 5xx rate, total request rate and error percentage per site and window."""
    is_error = LabelMatcher("status", "=~", "(?s)5..").holds_for(F.col("status"))
    site_rates = rates.groupBy("site", "window_end").agg(
        F.sum(F.when(is_error, F.col("rate")).otherwise(0.0)).alias("error_rate"),
        F.sum("rate").alias("total_rate"),
    )
    return site_rates.withColumn(
        "error_percent", F.expr("try_divide(100 * error_rate, total_rate)")
    )


def latency_samples(scraped: DataFrame) -> DataFrame:
    """Select the samples whose rates feed ``latency_p99``; ``series`` identifies the histogram and ``le`` the bucket."""
    buckets = select_metric(scraped, HTTP_DURATION_BUCKETS).filter(is_finite("value"))
    histogram_key = format_labels("map_filter(labels, (name, text) -> name <> 'le')")
    return buckets.select(
        "site",
        histogram_key.alias("series"),
        F.expr("labels['le'] as le"),
        "ts",
        "value",
    )


def with_bucket_bound(buckets: DataFrame) -> DataFrame:
    """Parse ``le`` into ``bound``, keeping only buckets where it is a finite number or '+Inf'."""
    return buckets.withColumn("bound", parse_number(F.col("le"))).filter(
        is_finite("bound") | (F.col("le") == "+Inf")
    )


def latency_p99(rates: DataFrame) -> DataFrame:
    """Compute the request rate and p99 latency per histogram and window."""
    quantiles = histogram_quantile(
        with_bucket_bound(rates), ["site", "series", "window_end"], 0.99
    )
    return quantiles.withColumnRenamed("quantile", "p99_seconds")


def compute_http_errors(scraped: DataFrame) -> DataFrame:
    """Compute the HTTP error percentage from scraped samples."""
    return error_share(compute_counter_windows(request_samples(scraped)))


def compute_http_latency(scraped: DataFrame) -> DataFrame:
    """Compute the p99 HTTP latency from scraped samples."""
    return latency_p99(compute_counter_windows(latency_samples(scraped)))


def pod_restarts(scraped: DataFrame) -> DataFrame:
    """Count restarts over the trailing hour, per pod and minute."""
    windows = compute_counter_windows(
        select_finite_samples(select_metric(scraped, POD_RESTARTS)), minutes=60
    )
    return windows.selectExpr("site", "series", "window_end", "increase as restarts")


def resample_gauge(
    scraped: DataFrame, metric: str, *matchers: LabelMatcher
) -> DataFrame:
    """Resample a gauge to one row per series and minute, returning ``site``, ``ts`` and ``value``."""
    resampled = resample(
        select_finite_samples(select_metric(scraped, metric, *matchers))
    )
    return resampled.selectExpr("site", "step_ts as ts", "value")


def _windows_to_readings(windows: DataFrame, value_column: str) -> DataFrame:
    return windows.selectExpr("site", "window_end as ts", f"{value_column} as value")


def _compute_usage_readings(scraped: DataFrame, metric_id: str) -> DataFrame:
    gauges = [
        gauge
        for gauge, check in (FREE_BYTES_GAUGES | TOTAL_BYTES_GAUGES).items()
        if check == metric_id
    ]
    return used_percent(scraped.filter(F.col("metric").isin(*gauges))).selectExpr(
        "site", "ts", "used_percent as value"
    )


Formula = Callable[[DataFrame], DataFrame]

# Maps each check to the function that computes its ``site``, ``ts`` and ``value`` from scraped samples.
FORMULAS: Mapping[str, Formula] = {
    "cpu_high": lambda scraped: _windows_to_readings(
        compute_cpu_usage(scraped), "cpu_percent"
    ),
    "memory_high": lambda scraped: _compute_usage_readings(scraped, "memory_high"),
    "disk_usage": lambda scraped: _compute_usage_readings(scraped, "disk_usage"),
    "http_error_rate": lambda scraped: _windows_to_readings(
        compute_http_errors(scraped), "error_percent"
    ),
    "http_latency_p99": lambda scraped: _windows_to_readings(
        compute_http_latency(scraped), "p99_seconds"
    ),
    "pod_restarts": lambda scraped: _windows_to_readings(
        pod_restarts(scraped), "restarts"
    ),
    "db_connections": lambda scraped: resample_gauge(scraped, DB_CONNECTIONS),
    "queue_backlog": lambda scraped: resample_gauge(
        scraped, QUEUE_READY, LabelMatcher("queue", "=", "orders")
    ),
}


def compute_check_readings(
    scraped: DataFrame, formulas: Mapping[str, Formula] = FORMULAS
) -> DataFrame:
    """Compute all checks as one table of readings, taking the maximum where a site has several series."""
    check_dfs = (
        formula(scraped).select(
            "site", F.lit(metric_id).alias("metric_id"), "ts", "value"
        )
        for metric_id, formula in formulas.items()
    )
    readings = reduce(DataFrame.unionByName, check_dfs)
    return (
        readings.groupBy(*CHECK_KEYS, "ts")
        .agg(F.max("value").alias("value"))
        .filter("value is not null")
    )
