"""Sections of the detailed log report. Each processes many reports at once, grouped by the report keys.

Input lines must have the columns that the section uses: issue flags, severity, or the isolation forest's ``is_anomaly``.
Count-only sections also accept the output of ``aggregate_line_counts``, where each row is weighted by ``copies``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import NANOS_PER_SECOND, floor_div, from_nanos, format_utc
from tocsin.functions.issues import (
    ENDPOINT_REGEX,
    EXCEPTION_TYPE_REGEX,
    ISSUE_PATTERNS,
    SEVERITY_SCORES,
    Patterns,
    is_network_failure,
    is_severe,
    with_flags,
    with_severity,
)
from tocsin.functions.patterns import find_all
from tocsin.functions.text import ascii_bar, truncate_text
from tocsin.operators.log_anomalies import with_time_bucket
from tocsin.operators.log_lines import REPORT_KEYS
from tocsin.operators.ordering import with_row_numbers, top_n_per_group

# A burst is more than this many lines from one container in ten seconds.
BURST_LINE_THRESHOLD = 50

# Number of entries shown in the ranked sections.
TOP_N = 10


def aggregate_line_counts(scored_lines: DataFrame, flags: Iterable[str]) -> DataFrame:
    """Count lines by container, severity, anomaly status and issue flags. Low cardinality keeps the result small."""
    return scored_lines.groupBy(
        *REPORT_KEYS, "container", "severity_score", "is_anomaly", *flags
    ).agg(
        F.count("*").alias("copies"),
        F.min("ts_ns").alias("first_ns"),
        F.max("ts_ns").alias("last_ns"),
    )


def _count_if_sql(df: DataFrame, condition: str = "true") -> str:
    """Return SQL that counts the lines matching a condition, weighted by ``copies`` if ``df`` is pre-aggregated."""
    return f"sum(if({condition}, {'copies' if 'copies' in df.columns else 1}, 0))"


def build_report_header(line_counts: DataFrame) -> DataFrame:
    """Summarize aggregated line counts into one row per report: time range and line, container and anomaly counts."""
    totals = line_counts.groupBy(*REPORT_KEYS).agg(
        F.min("first_ns").alias("first_ns"),
        F.max("last_ns").alias("last_ns"),
        F.sum("copies").alias("total_lines"),
        F.count_distinct("container").alias("containers"),
        F.expr(_count_if_sql(line_counts, "is_anomaly")).alias("anomalies"),
    )
    return totals.select(
        *REPORT_KEYS,
        from_nanos("first_ns").alias("first_ts"),
        from_nanos("last_ns").alias("last_ts"),
        "total_lines",
        "containers",
        F.expr("total_lines - anomalies as normal_lines"),
        "anomalies",
    )


def severity_breakdown(classified_lines: DataFrame) -> DataFrame:
    """Count lines per severity and add a text bar. All five levels are included, even those with no lines."""
    levels_sql = ", ".join(
        f"('{severity}' as severity, {score} as severity_score, "
        f"{_count_if_sql(classified_lines, f'severity_score = {score}')} as line_count)"
        for severity, score in SEVERITY_SCORES.items()
    )
    counts = (
        classified_lines.groupBy(*REPORT_KEYS)
        .agg(F.expr(f"array({levels_sql}) as levels"))
        .select(*REPORT_KEYS, F.inline("levels"))
    )
    return counts.withColumn("bar", ascii_bar("line_count", 50))


def top_repeated_errors(classified_lines: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the most frequent (container, message) pairs among severe lines."""
    counts = (
        classified_lines.filter(is_severe())
        .groupBy(*REPORT_KEYS, "container", "message")
        .agg(F.count("*").alias("line_count"))
    )
    top = top_n_per_group(
        counts, REPORT_KEYS, [F.desc("line_count"), "container", "message"], limit
    )
    return top.select(
        *REPORT_KEYS,
        "place",
        "container",
        truncate_text("message", 120).alias("message_head"),
        "line_count",
    )


def _rank_containers(lines: DataFrame, count_column: str) -> DataFrame:
    counts = lines.groupBy(*REPORT_KEYS, "container").agg(
        F.expr(_count_if_sql(lines)).alias(count_column)
    )
    ranked = with_row_numbers(
        counts,
        REPORT_KEYS,
        F.struct(-F.col(count_column), truncate_text("container", 2)),
        ["container"],
    )
    return ranked.selectExpr(*counts.columns, "int(place) as place")


def network_failures(flagged_lines: DataFrame) -> DataFrame:
    """Rank all containers with network failures by failure count."""
    return _rank_containers(flagged_lines.filter(is_network_failure()), "failures")


def rank_containers_by_exceptions(flagged_lines: DataFrame) -> DataFrame:
    """Rank all containers with exception or traceback lines by the number of such lines."""
    return _rank_containers(flagged_lines.filter("is_exception = 1"), "exceptions")


def _count_mentions(
    lines: DataFrame, regex: str, match_column: str, *extra_aggs: Column
) -> DataFrame:
    matches = lines.withColumn(match_column, F.explode(find_all("message", regex)))
    return matches.groupBy(*REPORT_KEYS, match_column).agg(
        F.count("*").alias("mentions"), *extra_aggs
    )


def failing_endpoints(flagged_lines: DataFrame, limit: int = TOP_N) -> DataFrame:
    """Return the endpoints mentioned most often in network failures, breaking ties by earliest mention."""
    counts = _count_mentions(
        flagged_lines.filter(is_network_failure()),
        ENDPOINT_REGEX,
        "endpoint",
        F.min("ts_ns").alias("first_ns"),
    )
    top = top_n_per_group(
        counts, REPORT_KEYS, [F.desc("mentions"), "first_ns", "endpoint"], limit
    )
    return top.select(*REPORT_KEYS, "place", "endpoint", "mentions")


def exception_types(flagged_lines: DataFrame) -> DataFrame:
    """Count mentions of each exception type in exception and traceback lines."""
    return _count_mentions(
        flagged_lines.filter("is_exception = 1"), EXCEPTION_TYPE_REGEX, "exception_type"
    )


def get_top_bursts(
    lines: DataFrame, limit: int = TOP_N, threshold: int = BURST_LINE_THRESHOLD
) -> DataFrame:
    """Return the largest bursts: time buckets in which one container logged more than ``threshold`` lines."""
    counts = (
        with_time_bucket(lines)
        .groupBy(*REPORT_KEYS, "container", "time_bucket")
        .count()
    )
    order = [F.desc("count"), "time_bucket", "container"]
    top = top_n_per_group(
        counts.filter(F.col("count") > threshold), REPORT_KEYS, order, limit
    )
    return top.selectExpr(
        *REPORT_KEYS, "place", "container", "time_bucket", "count as burst_count"
    )


def anomalies_by_container(scored_lines: DataFrame) -> DataFrame:
    """Summarize each container's anomalies: count, distinct severities and the earliest message, truncated."""
    by_container = scored_lines.filter("is_anomaly").groupBy(*REPORT_KEYS, "container")
    return by_container.agg(
        F.count("*").alias("anomaly_count"),
        F.array_join(F.sort_array(F.collect_set("severity")), ", ").alias("severities"),
        truncate_text(F.min(F.struct("ts_ns", "message"))["message"], 80).alias(
            "sample_line"
        ),
    )


def pattern_hits(
    scored_lines: DataFrame, flags: Iterable[str] = tuple(ISSUE_PATTERNS)
) -> DataFrame:
    """Count each issue pattern's hits among anomalies and among all lines, omitting patterns with no anomaly hits."""
    pattern_aggs = [
        F.struct(
            F.lit(flag.removeprefix("is_").replace("_", " ").upper()).alias("pattern"),
            F.expr(_count_if_sql(scored_lines, f"is_anomaly and {flag} = 1")).alias(
                "hits"
            ),
            F.expr(_count_if_sql(scored_lines, f"{flag} = 1")).alias("all_hits"),
        )
        for flag in flags
    ]
    counts = (
        scored_lines.groupBy(*REPORT_KEYS)
        .agg(F.array(*pattern_aggs).alias("totals"))
        .select(*REPORT_KEYS, F.inline("totals"))
    )
    return counts.filter("hits > 0").withColumn("bar", ascii_bar("hits", 40))


def build_anomaly_listing(scored_lines: DataFrame) -> DataFrame:
    """Format each anomaly as a readable entry, numbered chronologically within its container."""
    keys = [*REPORT_KEYS, "container"]
    anomalies = scored_lines.filter("is_anomaly").select(
        *keys, "ts_ns", "source", "severity", "message"
    )
    numbered = with_row_numbers(
        anomalies,
        keys,
        floor_div("ts_ns", NANOS_PER_SECOND),
        ["ts_ns", "message", "source"],
    )
    entry = F.format_string(
        "[%s] [%s] [%s] %s",
        truncate_text("severity", 4),
        format_utc("ts"),
        "source",
        truncate_text("message", 120),
    )
    return numbered.withColumn("ts", from_nanos("ts_ns")).select(
        *keys,
        F.col("place").cast("int"),
        F.col("group_size").alias("container_anomalies"),
        "ts_ns",
        entry.alias("entry"),
    )


def summarize_pattern_edits(classified_lines: DataFrame, edits: Patterns) -> DataFrame:
    """Compare each edited pattern with its default, per report. Input flags and severities must reflect the edits.

    ``hits`` counts the edited pattern's matches, ``gained`` those the default misses, and ``lost`` the lines only the
    default matches. ``raised`` and ``lowered`` count gained or lost lines whose severity changed under all edits combined.
    """
    edited = classified_lines.select(
        "*", F.struct(*edits, "severity_score").alias("edited")
    )
    unflagged = edited.withColumns({name: F.lit(0) for name in edits})
    baseline = with_severity(
        with_flags(
            unflagged,
            {name: ISSUE_PATTERNS[name] for name in edits.keys() & ISSUE_PATTERNS},
        )
    )
    effects_sql = ", ".join(
        f"""struct('{name}' as pattern,
                   count_if(edited.{name} = 1) as hits,
                   count_if(edited.{name} > {name}) as gained,
                   count_if(edited.{name} < {name}) as lost,
                   count_if(edited.{name} <> {name} and edited.severity_score > severity_score) as raised,
                   count_if(edited.{name} <> {name} and edited.severity_score < severity_score) as lowered)"""
        for name in edits
    )
    return (
        baseline.groupBy(*REPORT_KEYS)
        .agg(F.expr(f"array({effects_sql}) as effects"))
        .select(*REPORT_KEYS, F.inline("effects"))
    )
