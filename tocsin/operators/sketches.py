"""Fleet-wide estimates from mergeable sketches, which shuffle a bounded-size summary instead of the raw values."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.issues import is_severe
from tocsin.operators.isolation import CONTAMINATION

# Theta sketches with 2 ** 14 entries are exact up to that many distinct values, with a 0.8% standard error beyond.
_THETA_LG_NOMINAL_ENTRIES = 14

# With this many counters, the frequent-items sketch has an error below 0.03% of the total row count.
_MAX_TRACKED_MESSAGES = 10_000

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 10_000


def _estimate_distinct_count(*columns: str) -> Column:
    return F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64(*columns), _THETA_LG_NOMINAL_ENTRIES)
    )


def estimate_distinct_sources(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct containers and messages per site and ``hour_start``."""
    return lines.groupBy("site", "hour_start").agg(
        F.count("*").alias("line_count"),
        _estimate_distinct_count("host", "container").alias("containers"),
        _estimate_distinct_count("message").alias("messages"),
    )


def estimate_frequent_errors(
    classified_lines: DataFrame, min_support: float = 0.005
) -> DataFrame:
    """Return messages that make up at least the fraction ``min_support`` of severe lines, with estimated counts.

    The threshold is set 10% below ``min_support`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_support
    max_items_tracked = max(_MAX_TRACKED_MESSAGES, math.ceil(50 / min_support))
    top_k = classified_lines.filter(is_severe()).agg(
        F.expr(
            f"approx_top_k(message, {math.ceil(2 / min_support)}, {max_items_tracked}) as top"
        ),
        F.count("*").alias("severe_lines"),
    )
    candidates = top_k.selectExpr(
        "inline(top) as (message, line_count)", "severe_lines"
    )
    return candidates.filter(F.col("line_count") >= threshold * F.col("severe_lines"))


def estimate_zscore_cutoffs(
    scored_readings: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Estimate the absolute z-score exceeded by the fraction ``contamination`` of readings, per check across all sites."""
    by_check = scored_readings.filter("z is not null").groupBy("metric_id")
    return by_check.agg(
        F.count("*").alias("scored"),
        F.percentile_approx(F.abs("z"), 1 - contamination, _PERCENTILE_ACCURACY).alias(
            "cutoff"
        ),
        F.count_if("zscore_flag").alias("above_three"),
    )
