"""Feature extraction and anomaly scoring for log lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import period_start
from tocsin.functions.issues import (
    ISSUE_PATTERNS,
    LEVEL_PATTERNS,
    Patterns,
    with_flags,
    with_severity,
)
from tocsin.operators.forest import score_groups
from tocsin.operators.isolation import CONTAMINATION
from tocsin.operators.log_lines import REPORT_KEYS, with_report_hour
from tocsin.operators.skew import (
    SkewSplit,
    count_across_slices,
    salt_into_slices,
    split_skewed_groups,
)

BURST_SECONDS = 10

# Isolation forest input features for the basic and detailed reports.
BASIC_FEATURES = ("message_length", "level_score")
DETAILED_FEATURES = (
    "message_length",
    "severity_score",
    "burst_count",
    "msg_repeat_count",
    "is_exception",
    "is_connection_fail",
    "is_no_route",
    "is_timeout",
    "is_stacktrace",
    "is_tcp_error",
    "is_oom",
)

# Grouping keys for each frequency feature.
_FREQUENCY_GROUPINGS = {
    "burst_count": [*REPORT_KEYS, "container", "time_bucket"],
    "msg_repeat_count": [*REPORT_KEYS, "container", "message"],
}


def with_time_bucket(lines: DataFrame) -> DataFrame:
    """Add ``time_bucket``, the start of the ten-second window used to count bursts."""
    return lines.withColumn("time_bucket", period_start("ts_ns", BURST_SECONDS))


def _count_frequencies_without_shuffle(lines: DataFrame) -> DataFrame:
    """Add frequency counts to unsplit reports without a shuffle. The hash only speeds up the sorts."""
    counts = {
        name: F.count("*").over(Window.partitionBy(F.xxhash64(*keys), *keys))
        for name, keys in _FREQUENCY_GROUPINGS.items()
    }
    return lines.withColumns(counts)


def _count_report_frequencies(lines: DataFrame) -> SkewSplit:
    reports = split_skewed_groups(with_report_hour(lines), REPORT_KEYS).map(
        with_time_bucket
    )
    return reports.map(
        light=_count_frequencies_without_shuffle,
        heavy=lambda df: count_across_slices(
            salt_into_slices(df), _FREQUENCY_GROUPINGS
        ),
    )


def _compute_detailed_features(
    lines: DataFrame, patterns: Patterns, all_flags: bool
) -> SkewSplit:
    unused_flags = (
        []
        if all_flags
        else [name for name in patterns if name not in DETAILED_FEATURES]
    )

    def with_flags_and_severity(df: DataFrame) -> DataFrame:
        return with_severity(with_flags(df, patterns)).drop(*unused_flags)

    return _count_report_frequencies(lines).map(with_flags_and_severity)


def with_frequency_counts(lines: DataFrame) -> DataFrame:
    """Add each container's line count per ten-second window and its repeat count per message within the report."""
    return _count_report_frequencies(lines).union()


def with_basic_features(lines: DataFrame) -> DataFrame:
    """Add the ``BASIC_FEATURES``. They are computed per row, so this also works on streaming DataFrames."""
    return with_flags(
        lines.withColumn("message_length", F.length("message")), LEVEL_PATTERNS
    )


def with_detailed_features(lines: DataFrame) -> DataFrame:
    """Add the ``DETAILED_FEATURES``."""
    return _compute_detailed_features(lines, ISSUE_PATTERNS, all_flags=False).union()


def score_reports(
    lines: DataFrame,
    contamination: float = CONTAMINATION,
    patterns: Patterns = ISSUE_PATTERNS,
    all_flags: bool = False,
    order: Sequence[str] = (),
) -> DataFrame:
    """Score every line on the detailed features against the other lines of its report.

    All columns of ``lines`` pass through the scoring tasks, so select only those that are needed. For the same
    reason, non-feature flags are dropped unless ``all_flags`` is set. For ``order``, see ``score_groups``.
    """
    return score_groups(
        _compute_detailed_features(lines, patterns, all_flags),
        DETAILED_FEATURES,
        contamination,
        order,
    )


def score_responses(
    lines: DataFrame, contamination: float = CONTAMINATION
) -> DataFrame:
    """Score every line on the basic features against the other lines of its response.

    Each response arrived as a single row, so it is known to fit in one task and needs no skew check.
    """
    return score_groups(
        SkewSplit(["response_id"], with_basic_features(lines), None),
        BASIC_FEATURES,
        contamination,
    )
