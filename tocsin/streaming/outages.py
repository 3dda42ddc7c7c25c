"""Outage detection for the log feed. When a host or the whole fleet stops sending, heartbeats keep the watermark advancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tocsin.operators.log_lines import CONTAINER_KEYS, RunSchedule, clean_lines
from tocsin.scratch import materialize
from tocsin.sinks.tables import AppendTable, SnapshotTable, write_in_parallel
from tocsin.streaming.feeds import Feed
from tocsin.streaming.logs import (
    account_for_lateness,
    aggregate_closed_runs,
    filter_on_time_lines,
)
from tocsin.streaming.service import StreamingService

FEED_KEY = ["scope", "feed"]
OUTAGE_KEY = [*FEED_KEY, "dark_at"]

_ALERT_SCHEMA = (
    "scope string, feed string, dark_at timestamp, containers bigint, last_ts_ns bigint"
)


class OutageTable:
    """Outage history, stored as two append-only tables: ``alerts`` for outage starts and ``returns`` for recoveries."""

    def __init__(self, spark: SparkSession, output: str):
        self.alerts = AppendTable(spark, f"{output}/outage_alerts", _ALERT_SCHEMA)
        recovery_schema = (
            "scope string, feed string, dark_at timestamp, back_at timestamp"
        )
        self.returns = AppendTable(spark, f"{output}/outage_returns", recovery_schema)

    def read(self) -> DataFrame:
        """Return all outages. ``back_at`` is null for ongoing ones."""
        return self.alerts.read().join(self.returns.read(), OUTAGE_KEY, "left")


def watch_for_outages(
    service: StreamingService, feed: Feed, schedule: RunSchedule = RunSchedule()
) -> OutageTable:
    """Alert once when a host, or the whole fleet, has no lines in a run after logging in the previous one."""
    spark = service.spark
    outages = OutageTable(service.spark, service.output)
    last_runs_table = SnapshotTable(
        spark, f"{service.output}/last_runs", f"{_ALERT_SCHEMA}, is_alerted boolean"
    )

    def detect_outages(closed_runs: DataFrame, batch_id: int) -> None:
        scoped_runs = closed_runs.dropna().selectExpr(
            "*", "stack(2, 'host', host, 'fleet', 'all') as (scope, feed)"
        )
        # Record each active run as a candidate outage, which is confirmed if the next run has no lines.
        next_run_end = F.timestamp_seconds(
            F.unix_seconds("run_end") + schedule.interval
        )
        active_runs = scoped_runs.groupBy(
            *FEED_KEY, "run_end", next_run_end.alias("dark_at")
        ).agg(
            F.count("*").alias("containers"),
            F.max("last_ts_ns").alias("last_ts_ns"),
            F.lit(False).alias("is_alerted"),
        )
        runs = last_runs_table.read(before=batch_id).unionByName(
            active_runs, allowMissingColumns=True
        )
        candidates = runs.withColumn(
            "back_at",
            F.lead("run_end").over(Window.partitionBy(*FEED_KEY).orderBy("dark_at")),
        )
        is_outage = (
            F.col("dark_at") <= closed_runs.agg(F.max("run_end")).scalar()
        ) & F.expr("not back_at <=> dark_at")
        flagged = materialize(candidates.withColumn("is_dark", is_outage))
        columns = [*OUTAGE_KEY, "containers", "last_ts_ns"]
        new_outages = flagged.filter("is_dark and not is_alerted")
        recoveries = flagged.filter("is_dark and back_at is not null")
        latest_runs = flagged.filter("back_at is null").selectExpr(
            *columns, "is_dark as is_alerted"
        )
        write_in_parallel(
            spark,
            lambda: outages.alerts.append(new_outages.select(columns), batch_id),
            lambda: outages.returns.append(
                recoveries.select(*OUTAGE_KEY, "back_at"), batch_id
            ),
            lambda: last_runs_table.replace(latest_runs, batch_id),
        )

    lines = clean_lines(filter_on_time_lines(feed.rows()))
    last_ts_expr = F.max("ts_ns").alias("last_ts_ns")
    service.each_result(
        aggregate_closed_runs(feed, lines, CONTAINER_KEYS, last_ts_expr, schedule),
        "outages",
        detect_outages,
    )
    account_for_lateness(service, feed)
    return outages
