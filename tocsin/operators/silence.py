"""Detect containers that stop logging, a failure that searching log content cannot reveal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE,
    NANOS_PER_SECOND,
    RUN_INTERVAL_SECONDS,
    floor_div,
    period_end,
)
from tocsin.operators.log_lines import (
    CONTAINER_KEYS,
    RUN_KEYS,
    RunSchedule,
    with_run_end,
)
from tocsin.operators.ordering import with_row_numbers
from tocsin.scratch import materialize
from tocsin.sources.log_responses import (
    RESPONSE_FAILURE_REASONS,
    flatten_responses,
    parse_responses,
)

# Silence alert template, formatted with the container name and the run's lookback in minutes.
SILENCE_MESSAGE = (
    "Container '%s' has stopped sending logs. It was active in the previous run but sent 0 logs "
    "in the last %d minutes. Container may have crashed or stopped."
)


def compute_container_presence(
    lines: DataFrame, run_seconds: int = RUN_INTERVAL_SECONDS
) -> DataFrame:
    """Return one row per run and active container, with the timestamp of its last log line in that run."""
    return (
        with_run_end(lines, run_seconds)
        .groupBy(*RUN_KEYS, "container")
        .agg(F.max("ts_ns").alias("last_ts_ns"))
    )


def detect_silences(
    presence: DataFrame, last_run_end: Column, schedule: RunSchedule = RunSchedule()
) -> DataFrame:
    """Return one row per logging gap, at the first run up to ``last_run_end`` in which the container is missing.

    Avoids building a grid of all runs: the first missed run is derived from each row of ``compute_container_presence``,
    and the container's next row shows whether it resumed logging by then.
    """
    next_active_run = F.lead("run_end").over(
        Window.partitionBy(*CONTAINER_KEYS).orderBy("run_end")
    )
    first_missed_run = period_end(
        f"(last_ts_ns + {schedule.lookback * NANOS_PER_SECOND})", schedule.interval
    )
    gaps = presence.select(
        "host",
        first_missed_run.alias("missed"),
        "container",
        "last_ts_ns",
        next_active_run.alias("comeback"),
    )
    silences = gaps.filter("comeback is null or comeback > missed").filter(
        F.col("missed") <= last_run_end
    )
    return silences.drop("comeback").withColumnRenamed("missed", "run_end")


def with_host_empty(silences: DataFrame, presence: DataFrame) -> DataFrame:
    """Add ``host_empty``, true if the whole host sent no logs in that run, which suggests a host or collector failure."""
    active_runs = (
        presence.select(*RUN_KEYS).distinct().withColumn("host_empty", F.lit(False))
    )
    return silences.join(active_runs, RUN_KEYS, "left").fillna({"host_empty": True})


def with_silence_message(
    silences: DataFrame, lookback_seconds: int = RUN_INTERVAL_SECONDS
) -> DataFrame:
    """Add the ``severity`` and ``message`` of a silence alert."""
    message = F.format_string(
        SILENCE_MESSAGE, "container", F.lit(lookback_seconds // MINUTE)
    )
    return silences.withColumns({"severity": F.lit("CRITICAL"), "message": message})


def detect_missing_containers(
    responses: DataFrame, poll_lookback_seconds: int = RUN_INTERVAL_SECONDS
) -> DataFrame:
    """Return containers present in a host's previous poll but missing from the current one, with the ``cause``.

    Only 'silent' means that the container itself stopped; 'fetch_failed' and 'no_lines' mean the poll found no containers.
    """
    polls = responses.filter(F.col("lookback_s") == poll_lookback_seconds)
    numbered_polls = with_row_numbers(
        polls.select("response_id", "host", "fetched_at"),
        ["host"],
        band=F.unix_seconds("fetched_at"),
        order=["fetched_at", "response_id"],
    )
    poll_results = materialize(
        flatten_responses(polls).select("response_id", "container", "reason").distinct()
    )
    active_containers = (
        poll_results.filter("reason is null")
        .join(numbered_polls, "response_id")
        .select("host", "place", "container")
    )
    missing_containers = active_containers.withColumn("place", F.col("place") + 1).join(
        active_containers, active_containers.columns, "anti"
    )
    poll_statuses = poll_results.groupBy("response_id").agg(
        F.max(F.col("reason").isin(*RESPONSE_FAILURE_REASONS)).alias("failed"),
        F.max(F.isnull("reason")).alias("has_lines"),
    )
    return missing_containers.join(
        numbered_polls.join(poll_statuses, "response_id", "left"), ["host", "place"]
    ).selectExpr(
        "response_id",
        "container",
        "host",
        "fetched_at",
        "case when failed then 'fetch_failed' when has_lines then 'silent' else 'no_lines' end as cause",
    )


def compute_fetch_coverage(responses: DataFrame) -> DataFrame:
    """Compute ``fetched_share``, the fraction of each host's run covered by successful fetches. Omits uncovered runs."""
    run_micros = RUN_INTERVAL_SECONDS * MICROS_PER_SECOND
    successful = parse_responses(responses).filter("failure is null and lookback_s > 0")
    fetch_intervals = successful.selectExpr(
        "host",
        "unix_micros(fetched_at) as stop",
        f"stop - lookback_s * {MICROS_PER_SECOND}L as start",
    )
    run_overlaps = fetch_intervals.withColumn(
        "run",
        F.explode(
            F.sequence(
                floor_div("start", run_micros), floor_div("(stop - 1)", run_micros)
            )
        ),
    )
    preceding_window = (
        Window.partitionBy("host", "run")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    added_coverage = f"greatest(least(stop, (run + 1) * {run_micros}) - greatest(start, run * {run_micros}, reached), 0)"
    by_run = run_overlaps.withColumn(
        "reached", F.max("stop").over(preceding_window)
    ).groupBy("host", "run")
    coverage = by_run.agg(
        F.expr(f"sum({added_coverage}) / {run_micros} as fetched_share")
    )
    return coverage.selectExpr(
        "host",
        f"timestamp_micros((run + 1) * {run_micros}) as run_end",
        "fetched_share",
    )
