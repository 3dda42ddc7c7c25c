"""Incremental metric alerting: each run evaluates new readings, taking previously sent alerts into account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import MICROS_PER_SECOND, floor_div
from tocsin.functions.numbers import is_finite
from tocsin.jobs.alert_handling import AlertHandler, EnrichmentContext
from tocsin.operators.cooldown import COOLDOWN_SECONDS, apply_cooldown
from tocsin.operators.detectors import (
    CHECK_KEYS,
    HISTORY_SIZE,
    READING_COLUMNS,
    clean_readings,
    flag_readings,
)
from tocsin.operators.ordering import top_n_per_group
from tocsin.scratch import materialize, scratch_scope
from tocsin.sinks.tables import KeyedTable

_HISTORY_SCHEMA = (
    "site string, metric_id string, history array<struct<ts: timestamp, value: double>>"
)
_COOLDOWN_MICROS = COOLDOWN_SECONDS * MICROS_PER_SECOND


class MetricAlerting:
    """Alerting job that stores each check's latest readings in ``check_histories``, upserting only affected checks."""

    def __init__(self, alert_handler: AlertHandler):
        self._handling = alert_handler
        self._histories = KeyedTable(
            alert_handler.spark,
            f"{alert_handler.output}/check_histories",
            _HISTORY_SCHEMA,
            CHECK_KEYS,
        )

    @scratch_scope()
    def advance(
        self,
        new_polls: DataFrame,
        all_polls: DataFrame,
        checks: DataFrame,
        surroundings: EnrichmentContext,
    ) -> None:
        """Evaluate each check from its earliest poll in ``new_polls`` onward and handle the resulting alerts.

        In-order polls produce the same alerts as a single batch run. A check with late data is reprocessed from
        ``all_polls``. No alert is raised within the cooldown of one already sent, so reprocessing is idempotent.
        """
        new_polls = new_polls.filter(is_finite("value")).select(READING_COLUMNS)
        start_times = materialize(
            new_polls.groupBy(*CHECK_KEYS).agg(F.min("ts").alias("start"))
        )
        if (
            earliest := start_times.agg(F.unix_micros(F.min("start"))).first()[0]
        ) is None:
            return
        histories = materialize(
            self._histories.read(only=start_times.select(CHECK_KEYS)).join(
                start_times, CHECK_KEYS
            )
        )
        recent = new_polls.union(histories.select(*CHECK_KEYS, F.inline("history")))
        late_checks = histories.filter("start <= array_max(history.ts)")
        readings = (
            recent
            if late_checks.isEmpty()
            else recent.union(
                all_polls.join(late_checks, CHECK_KEYS, "semi").select(READING_COLUMNS)
            )
        )

        sent_alerts = self._handling.alerts.read().filter(
            f"delivery_id is null and ts > timestamp_micros({earliest - _COOLDOWN_MICROS})"
        )
        sent_alerts = materialize(sent_alerts.select(*CHECK_KEYS, "ts"))
        candidates = flag_readings(readings, checks).map(
            lambda flagged: _filter_outside_cooldown(
                flagged.join(start_times, CHECK_KEYS)
                .filter("ts >= start")
                .drop("start"),
                sent_alerts,
            )
        )
        self._handling.handle_check_alerts(apply_cooldown(candidates), surroundings)
        latest_readings = top_n_per_group(
            clean_readings(recent), CHECK_KEYS, [F.desc("ts")], HISTORY_SIZE
        )
        self._histories.put(
            latest_readings.groupBy(*CHECK_KEYS).agg(
                F.collect_list(F.struct("ts", "value")).alias("history")
            )
        )


def _filter_outside_cooldown(candidates: DataFrame, alerts: DataFrame) -> DataFrame:
    """Drop candidates within the cooldown of an alert for their check, joining only equal or adjacent time buckets."""
    period = floor_div("unix_micros(ts)", _COOLDOWN_MICROS)
    alert_periods = alerts.select(
        *CHECK_KEYS, F.unix_micros("ts"), F.explode(F.sequence(period - 1, period + 1))
    )
    in_cooldown = F.expr(
        f"site = _site and metric_id = _metric_id and abs(unix_micros(ts) - _alerted) < {_COOLDOWN_MICROS}"
    )
    # Force a sort-merge join: the alert files are small, so Spark would otherwise broadcast all the exploded rows.
    alert_periods = alert_periods.toDF(
        "_site", "_metric_id", "_alerted", "_period"
    ).hint("merge")
    return candidates.join(
        alert_periods, in_cooldown & (period == F.col("_period")), "anti"
    )
