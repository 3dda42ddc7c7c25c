"""Status, history and anomaly detection (threshold, isolation, z-score) for checks polled about once a minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.numbers import is_finite
from tocsin.operators import detectors, sketches, status
from tocsin.operators.cooldown import (
    COOLDOWN_SECONDS,
    apply_cooldown,
    apply_cooldown_with_counts,
)
from tocsin.operators.detectors import (
    ALERT_REPORT_COLUMNS,
    CHECK_KEYS,
    DETECTOR_NAMES,
    READING_COLUMNS,
    ZSCORE_REPORT_COLUMNS,
)
from tocsin.operators.isolation import CONTAMINATION
from tocsin.plans.inputs import metric_responses, load_polls
from tocsin.scratch import materialize
from tocsin.sources.metric_responses import extract_instant_points, parse_responses
from tocsin.sources.tables import load


def check_status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per check and site, and whether it exceeds the threshold or is missing."""
    return status.build_status_board(
        load(spark, data_dir, "check_readings"), load(spark, data_dir, "metric_checks")
    )


def metric_threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that exceed their check's threshold in the catalogue."""
    checks = load(spark, data_dir, "metric_checks")
    breaches = detectors.join_check_catalogue(
        load_polls(spark, data_dir), checks
    ).filter("value > threshold")
    return detectors.join_check_catalogue(
        detectors.clean_readings(breaches), checks
    ).drop("metric_desc")


def metric_rolling_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last 60 values per check, raw and standardized, to warm-start the detectors."""
    return detectors.get_latest_window(
        detectors.clean_readings(load_polls(spark, data_dir))
    )


def metric_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's rolling z-score against the preceding readings."""
    return detectors.score_readings(load_polls(spark, data_dir)).selectExpr(
        ZSCORE_REPORT_COLUMNS
    )


def metric_isolation_check(
    spark: SparkSession, data_dir: str, *, contamination: float = CONTAMINATION
) -> DataFrame:
    """Flag outliers relative to each check's recent values, even if they are below the threshold."""
    scored_readings = detectors.score_readings(
        load_polls(spark, data_dir), contamination
    )
    return scored_readings.selectExpr(
        *READING_COLUMNS, "history_size", "score", "cutoff", "ml_flag as is_outlier"
    )


def metric_detector_votes(
    spark: SparkSession, data_dir: str, *, contamination: float = CONTAMINATION
) -> DataFrame:
    """Return readings flagged by the threshold, isolation or z-score detector, and which detectors fired."""
    checks = load(spark, data_dir, "metric_checks")
    flagged_readings = detectors.flag_readings(
        load_polls(spark, data_dir), checks, contamination=contamination
    )
    return flagged_readings.union().select(
        *READING_COLUMNS,
        "threshold",
        "severity",
        "service",
        *DETECTOR_NAMES,
        "detected_by",
    )


def metric_alert_cooldown(
    spark: SparkSession, data_dir: str, *, cooldown_seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Raise threshold and z-score alerts, at most one per check per cooldown period, and count suppressed alerts."""
    flagged_readings = detectors.flag_readings(
        load_polls(spark, data_dir),
        load(spark, data_dir, "metric_checks"),
        isolation=False,
    )
    alerts = apply_cooldown_with_counts(flagged_readings, cooldown_seconds)
    return alerts.select(*ALERT_REPORT_COLUMNS, "suppressed")


def approx_contamination_cutoffs(
    spark: SparkSession, data_dir: str, *, contamination: float = CONTAMINATION
) -> DataFrame:
    """Estimate each check's z-score cutoff for a contamination rate, for comparison with the fixed cutoff of 3."""
    return sketches.estimate_zscore_cutoffs(
        detectors.score_readings(load_polls(spark, data_dir)), contamination
    )


def polled_metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a metric store's raw instant query responses and return the alerts raised by the three detectors.

    Each response is reduced to the maximum finite value across its series, so a breach on any instance is detected.
    """
    points = extract_instant_points(
        parse_responses(metric_responses(spark, data_dir), "instant")
    )
    points_by_response = points.filter(is_finite("value") & F.isnotnull("ts")).groupBy(
        "response_id", *CHECK_KEYS
    )
    readings = materialize(
        points_by_response.agg(F.max(F.struct("value", "ts")).alias("worst")).select(
            *CHECK_KEYS, "worst.*"
        )
    )
    alerts = apply_cooldown(
        detectors.flag_readings(readings, load(spark, data_dir, "metric_checks"))
    )
    return alerts.select(ALERT_REPORT_COLUMNS)
