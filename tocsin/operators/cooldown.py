"""Suppress repeated alerts from a check during a cooldown period.

Suppressed candidates don't extend the cooldown, so each alert depends on the previous alert, not on the previous
candidate. This sequential dependency can't be expressed with a window frame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import MICROS_PER_SECOND
from tocsin.operators.ordering import as_of_join_latest, scan_in_order
from tocsin.operators.skew import SkewSplit
from tocsin.scratch import materialize

COOLDOWN_SECONDS = 900


def cooldown_gate(
    seconds: int, last_alert: int | None = None
) -> Callable[[int], tuple[int]]:
    """Return a stateful function that maps ordered candidate times to the latest alert time, in epoch microseconds."""

    def update_last_alert(now: int) -> tuple[int]:
        nonlocal last_alert
        if last_alert is None or now - last_alert >= seconds * MICROS_PER_SECOND:
            last_alert = now
        return (last_alert,)

    return update_last_alert


def _resolve_skewed_cooldowns(
    candidates: DataFrame, keys: list[str], seconds: int
) -> DataFrame:
    """Assign alert times without scanning a skewed key in a single task.

    Each candidate has an edge to the first candidate outside its cooldown. The alerts are the candidates reachable
    from a key's first candidate, which pointer doubling finds in a logarithmic number of passes.
    """
    cooldown_micros = seconds * MICROS_PER_SECOND
    # Negate the timestamps so that the backward as-of join searches forward.
    sources = candidates.selectExpr(
        *keys,
        "_time as source",
        f"-(_time + {cooldown_micros}) as as_of",
        "1 as wanted",
    )
    targets = candidates.selectExpr(*keys, "-_time as reversed")
    edges = materialize(
        as_of_join_latest(
            sources, targets, keys, "reversed", MICROS_PER_SECOND
        ).selectExpr(*keys, "source", "-reversed as target")
    )
    alerts = candidates.groupBy(*keys).agg(F.min("_time").alias("source"))
    while not edges.isEmpty():
        alerts = materialize(
            alerts.union(alerts.join(edges, [*keys, "source"]).select(*keys, "target"))
        )
        next_hops = edges.selectExpr(*keys, "source as target", "target as further")
        edges = materialize(
            edges.join(next_hops, [*keys, "target"]).selectExpr(
                *keys, "source", "further as target"
            )
        )

    # Alerts are at least one cooldown apart, so with time buckets of that size each candidate joins at most two.
    buckets_expr = f"sequence(source div {cooldown_micros}, (source + {cooldown_micros}) div {cooldown_micros})"
    buckets = alerts.selectExpr(
        *keys, "source as _alert_time", f"explode({buckets_expr}) as _period"
    )
    joined = candidates.selectExpr("*", f"_time div {cooldown_micros} as _period").join(
        materialize(buckets), [*keys, "_period"]
    )
    return joined.filter(
        f"_time >= _alert_time and _time < _alert_time + {cooldown_micros}"
    )


def with_alert_time(
    candidates: SkewSplit, seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Add ``alert_ts``: the candidate's own ``ts`` if it becomes an alert, otherwise that of the suppressing alert.

    Each group in the split has its own cooldown and must have at most one candidate per timestamp.
    """
    if seconds <= 0:
        return candidates.union().withColumn("alert_ts", F.col("ts"))

    def scan_candidates(df: DataFrame) -> DataFrame:
        return scan_in_order(
            df,
            candidates.keys,
            ["ts"],
            ["_time"],
            "_alert_time bigint",
            partial(cooldown_gate, seconds),
        )

    with_micros = candidates.map(lambda df: df.withColumn("_time", F.unix_micros("ts")))
    resolved = with_micros.map(
        light=scan_candidates,
        heavy=lambda df: _resolve_skewed_cooldowns(
            materialize(df), candidates.keys, seconds
        ),
    )
    return resolved.union().selectExpr(
        "* except (_time, _alert_time)", "timestamp_micros(_alert_time) as alert_ts"
    )


def apply_cooldown(candidates: SkewSplit, seconds: int = COOLDOWN_SECONDS) -> DataFrame:
    """Keep each group's first candidate and every later one at least ``seconds`` after the previous alert."""
    return with_alert_time(candidates, seconds).filter("ts = alert_ts").drop("alert_ts")


def apply_cooldown_with_counts(
    candidates: SkewSplit, seconds: int = COOLDOWN_SECONDS
) -> DataFrame:
    """Like ``apply_cooldown``, but also count the candidates that each alert ``suppressed``."""
    alert = F.first(
        F.when(F.expr("ts = alert_ts"), F.struct(*candidates.light.columns)),
        ignorenulls=True,
    )
    by_alert = with_alert_time(candidates, seconds).groupBy(
        *candidates.keys, "alert_ts"
    )
    return by_alert.agg(
        alert.alias("alert"), F.expr("count(*) - 1 as suppressed")
    ).select("alert.*", "suppressed")
