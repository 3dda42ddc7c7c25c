"""Track each log pattern's baseline count per run, and detect new patterns and spikes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import MICROS_PER_SECOND
from tocsin.functions.text import lookup
from tocsin.operators.ordering import scan_in_order

# Severity of each outcome that raises an alert.
ALERT_SEVERITIES = {"new_template": "WARNING", "spike": "ERROR"}


class BaselineRule(NamedTuple):
    """Alert thresholds, cooldown and exponential moving average weights for a pattern's baseline."""

    new_at_least: int = 3
    spike_factor: float = 3
    spike_above: int = 10
    cooldown_seconds: int = 1800
    weight_of_past: float = 0.8
    weight_of_run: float = 0.2

    @property
    def least_alerting_count(self) -> int:
        """The count below which a run never alerts, regardless of the baseline."""
        return min(self.new_at_least, self.spike_above + 1)

    def step(
        self, now: int, count: int, average: float | None, last_alert: int | None
    ) -> tuple:
        """Evaluate one run and return its outcome, updated average and last alert time. Times are in microseconds."""
        if (
            last_alert is not None
            and now - last_alert < self.cooldown_seconds * MICROS_PER_SECOND
        ):
            return "cooldown", average, last_alert
        if average is None:
            outcome = "new_template" if count >= self.new_at_least else "learned"
            average = float(count)
        else:
            outcome = (
                "spike"
                if count > max(average * self.spike_factor, self.spike_above)
                else "normal"
            )
            average = average * self.weight_of_past + count * self.weight_of_run
        return outcome, average, now if outcome in ALERT_SEVERITIES else last_alert

    def follower(self) -> Callable[..., tuple]:
        """Return a stateful function that processes one pattern's runs, starting from the first run's saved state."""
        state: Sequence | None = None

        def process_run(
            now: int, count: int, *saved_state: float | int | None
        ) -> tuple:
            nonlocal state
            avg_before, last_alert = state or saved_state
            outcome, *state = self.step(now, count, avg_before, last_alert)
            return avg_before, state[0], outcome, last_alert

        return process_run


def trace_baselines(
    counts: DataFrame,
    keys: Sequence[str],
    saved_state: DataFrame | None = None,
    rule: BaselineRule = BaselineRule(),
) -> DataFrame:
    """Add ``avg_before``, ``avg_after`` and ``outcome`` to the ``line_count`` of each pattern and ``run_end``.

    During the cooldown after an alert, a pattern neither alerts nor updates its average, so a long incident doesn't
    inflate the baseline. ``saved_state`` holds each pattern's initial ``avg_count`` and ``last_alert``. A pattern has
    one row per run regardless of its line count, so groups aren't skewed. ``alerted_before`` is the time of the last
    alert before the run, in epoch microseconds; together with ``avg_before``, it is enough to roll back the run.
    """
    counts = counts.withColumn("_now", F.unix_micros("run_end"))
    inputs = ["_now", "line_count", "_average", "_alerted"]
    if saved_state is None:
        counts = counts.selectExpr(
            "*", "double(null) as _average", "bigint(null) as _alerted"
        )
    else:
        initial_state = saved_state.selectExpr(
            *keys, "avg_count as _average", "unix_micros(last_alert) as _alerted"
        )
        counts = counts.join(initial_state.hint("shuffle_hash"), list(keys), "left")
    schema = (
        "avg_before double, avg_after double, outcome string, alerted_before bigint"
    )
    return scan_in_order(counts, keys, ["run_end"], inputs, schema, rule.follower).drop(
        "_now", "_average", "_alerted"
    )


def select_baseline_alerts(trace: DataFrame) -> DataFrame:
    """Return the trace rows that raise an alert, with ``alert_type`` and ``severity``."""
    alerts = trace.filter(F.col("outcome").isin(*ALERT_SEVERITIES)).withColumnRenamed(
        "outcome", "alert_type"
    )
    return alerts.withColumn("severity", lookup("alert_type", ALERT_SEVERITIES))


def update_baselines(
    trace: DataFrame,
    keys: Sequence[str],
    saved_state: DataFrame,
    first_seen_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge a trace into the saved baselines and return the latest state of each pattern.

    The columns in ``first_seen_cols`` keep their values from when the pattern was first seen.
    """
    updates = trace.select(
        *keys,
        *first_seen_cols,
        "run_end",
        F.col("avg_after").alias("avg_count"),
        F.when(F.col("outcome").isin(*ALERT_SEVERITIES), F.col("run_end")).alias(
            "last_alert"
        ),
    )
    # Saved rows have a null run_end, so they sort before every run.
    history = updates.unionByName(saved_state, allowMissingColumns=True)
    return history.groupBy(*keys).agg(
        *(
            F.expr(
                f"min(if(avg_count is null, null, (run_end, {name}))).{name} as {name}"
            )
            for name in first_seen_cols
        ),
        F.expr("max((run_end, avg_count)).avg_count as avg_count"),
        F.max("last_alert").alias("last_alert"),
    )
