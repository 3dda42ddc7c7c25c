"""The log table and its basic queries: search, lookback, tail and volume."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from operator import ge, le

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    NANOS_PER_SECOND,
    RUN_INTERVAL_SECONDS,
    epoch_nanos,
    floor_div,
    from_nanos,
    period_end,
    period_start,
)
from tocsin.functions.labels import LabelMatcher
from tocsin.functions.patterns import unicode_regex
from tocsin.functions.text import UNKNOWN, or_default, strip
from tocsin.operators.ordering import top_n_per_group

# A report covers one host and hour; an alert run covers one host and five minutes.
REPORT_KEYS = ["host", "hour_start"]
RUN_KEYS = ["host", "run_end"]
CONTAINER_KEYS = ["host", "container"]

# Stream labels exported as top-level columns; all others are in the ``labels`` map.
LABEL_COLUMNS = ("site", "host", "container_name", "source", "compose_service")

VOLUME_WINDOW_MINUTES = 5

# A timestamp more than this many seconds in the future indicates an incorrect clock.
MAX_CLOCK_SKEW_SECONDS = 600


@dataclass(frozen=True)
class RunSchedule:
    """Epoch-aligned schedule: a run ends every ``interval`` seconds and covers the preceding ``lookback`` seconds."""

    interval: int = RUN_INTERVAL_SECONDS
    lookback: int = RUN_INTERVAL_SECONDS

    def __post_init__(self) -> None:
        if not 0 < self.interval <= self.lookback:
            raise ValueError(
                "the run interval must be positive, and a shorter lookback would leave lines unseen"
            )

    def run_start(self, nanos: int) -> int:
        """Return the latest run boundary at or before a nanosecond timestamp, in epoch seconds."""
        return nanos // (self.interval * NANOS_PER_SECOND) * self.interval

    def back_to_back(self) -> RunSchedule:
        """Return a schedule with the same interval and non-overlapping (tumbling) windows."""
        return RunSchedule(self.interval, self.interval)


def clean_lines(raw_logs: DataFrame, *extra_columns: str) -> DataFrame:
    """Normalize exported lines into the log table: default missing labels to 'unknown' and strip messages."""
    return raw_logs.select(
        "site",
        or_default("host").alias("host"),
        or_default("container_name").alias("container"),
        or_default("source").alias("source"),
        or_default("compose_service").alias("compose_service"),
        "ts_ns",
        from_nanos("ts_ns").alias("ts"),
        strip("message").alias("message"),
        *extra_columns,
    ).withColumn("message_length", F.length("message"))


def clock_skew_micros() -> Column:
    """Return event time minus arrival time in microseconds, which is negative for most lines."""
    return floor_div("ts_ns", 1000) - F.unix_micros("received_at")


def with_report_hour(lines: DataFrame) -> DataFrame:
    """Add ``hour_start``, which together with the host identifies the line's report."""
    return lines.withColumn("hour_start", period_start("ts_ns", HOUR))


def with_run_end(
    lines: DataFrame, run_seconds: int = RUN_INTERVAL_SECONDS
) -> DataFrame:
    """Add ``run_end``, which together with the host identifies the line's alert run."""
    return lines.withColumn("run_end", period_end("ts_ns", run_seconds))


def explode_runs(lines: DataFrame, schedule: RunSchedule) -> DataFrame:
    """Emit each line once per run whose lookback covers it, with that run's ``run_end``."""
    lines = with_run_end(lines, schedule.interval)
    if schedule.lookback == schedule.interval:
        return lines
    run_ends = f"sequence(unix_seconds(run_end), ts_ns div {NANOS_PER_SECOND} + {schedule.lookback}, {schedule.interval})"
    return lines.withColumn("run_end", F.explode(F.expr(run_ends))).withColumn(
        "run_end", F.timestamp_seconds("run_end")
    )


def filter_lines(
    lines: DataFrame,
    host: str | None = None,
    since_ns: int | None = None,
    until_ns: int | None = None,
) -> DataFrame:
    """Filter exported or cleaned lines by host and by the range ``[since_ns, until_ns)``. Each filter is optional.

    If the table is partitioned by UTC ``date``, partitions outside the range are pruned.
    """
    if host is not None:
        lines = lines.filter(
            (or_default("host") if host == UNKNOWN else F.col("host")) == host
        )
    for compare, bound_ns in (ge, since_ns), (
        le,
        None if until_ns is None else until_ns - 1,
    ):
        if bound_ns is not None:
            lines = lines.filter(compare(F.col("ts_ns"), bound_ns))
            if "date" in lines.columns:
                lines = lines.filter(
                    compare(
                        F.col("date"),
                        F.date_from_unix_date(
                            F.lit(bound_ns // (DAY * NANOS_PER_SECOND))
                        ),
                    )
                )
    return lines


def search(
    raw_logs: DataFrame,
    matchers: Sequence[LabelMatcher] = (),
    pattern: str | None = None,
) -> DataFrame:
    """Return exported lines whose labels satisfy all matchers and whose message contains the regex ``pattern``."""
    for matcher in map(LabelMatcher._make, matchers):
        value = (
            F.col(matcher.label)
            if matcher.label in LABEL_COLUMNS
            else F.col("labels")[matcher.label]
        )
        raw_logs = raw_logs.filter(matcher.holds_for(value))
        if matcher.test == "=" and matcher.operand:
            # Repeat the filter as a plain equality so Parquet predicate pushdown can skip row groups.
            raw_logs = raw_logs.filter(value == matcher.operand)
    return (
        raw_logs
        if pattern is None
        else raw_logs.filter(F.col("message").rlike(unicode_regex(pattern)))
    )


def fetch_recent(
    raw_logs: DataFrame,
    now: datetime | None = None,
    lookback_seconds: int = HOUR,
    limit: int = 1000,
    host: str | None = None,
) -> DataFrame:
    """Return each host's latest ``limit`` lines in the lookback window, with the total count as ``lines_in_range``.

    ``now`` defaults to the first whole minute after the latest line, so that reruns are deterministic.
    """
    if now is None:
        latest_ns = raw_logs.agg(F.max("ts_ns")).first()[0] or 0
        now_ns = (
            (latest_ns // (MINUTE * NANOS_PER_SECOND) + 1) * MINUTE * NANOS_PER_SECOND
        )
    else:
        now_ns = epoch_nanos(now)
    in_range = clean_lines(
        filter_lines(
            raw_logs, host, now_ns - lookback_seconds * NANOS_PER_SECOND, now_ns
        )
    )
    latest_lines = top_n_per_group(
        in_range, ["host"], [F.desc("ts_ns"), "container", "message", "source"], limit
    )
    return latest_lines.join(
        in_range.groupBy("host").agg(F.count("*").alias("lines_in_range")), "host"
    )


def get_latest_container_lines(
    lines: DataFrame, limit: int = 100, keys: Sequence[str] = tuple(CONTAINER_KEYS)
) -> DataFrame:
    """Return the latest ``limit`` lines for each container; ``place`` 1 is the newest."""
    return top_n_per_group(lines, keys, [F.desc("ts_ns"), "message"], limit)


def with_line_rate(
    windows: DataFrame, minutes: int = VOLUME_WINDOW_MINUTES
) -> DataFrame:
    """Add ``lines_per_second``, computed from each window's ``line_count``."""
    return windows.withColumn(
        "lines_per_second", F.col("line_count") / (minutes * MINUTE)
    )


def compute_volume_rate(
    lines: DataFrame, minutes: int = VOLUME_WINDOW_MINUTES
) -> DataFrame:
    """Compute each container's line count and lines per second over a sliding window with a one-minute step.

    Lines are pre-aggregated per minute, so only those counts are replicated across overlapping windows.
    """
    per_minute = lines.groupBy(
        *CONTAINER_KEYS, period_start("ts_ns", MINUTE).alias("minute")
    ).count()
    windows = per_minute.groupBy(
        *CONTAINER_KEYS, F.window("minute", f"{minutes} minutes", "1 minute")
    )
    counts = windows.agg(F.sum("count").alias("line_count"))
    return with_line_rate(
        counts.selectExpr(*CONTAINER_KEYS, "window.end as window_end", "line_count"),
        minutes,
    )
