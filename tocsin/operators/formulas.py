"""Formula checks over multiple series: ratios of any two metrics, and histogram quantiles.

An operand selects the series of one ``metric`` whose labels satisfy its ``matchers``. At every minute boundary, each
series yields its latest value if ``kind`` is 'gauge', otherwise its 'rate' or 'increase' over ``window_seconds``. With
``sum_by``, series are grouped by those labels and summed, dropping all other labels. Missing labels count as empty.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import MINUTE
from tocsin.functions.labels import LabelMatcher, format_labels
from tocsin.functions.numbers import is_finite
from tocsin.operators.raw_checks import select_metric, with_bucket_bound
from tocsin.operators.series import (
    RATE_MINUTES,
    compute_counter_windows,
    histogram_quantile,
    resample,
)


class Operand(NamedTuple):
    metric: str
    kind: str
    window_seconds: int = RATE_MINUTES * MINUTE
    matchers: Sequence[Sequence[str]] = ()
    sum_by: Sequence[str] | None = None

    def values(self, scraped: DataFrame, **keys: Column) -> DataFrame:
        """Return a ``value`` per ``site``, ``ts`` and series, with the ``keys`` columns derived from its ``labels``."""
        samples = select_metric(
            scraped, self.metric, *map(LabelMatcher._make, self.matchers)
        ).filter(is_finite("value"))
        samples = samples.withColumn("source", format_labels("labels"))
        if self.sum_by is not None:
            samples = samples.withColumn(
                "labels",
                F.map_filter("labels", lambda name, _: name.isin(*self.sum_by)),
            )
        keys = {"series": format_labels("labels")} | keys
        samples = samples.withColumns(keys)
        series_keys = ["site", *keys]
        samples = samples.select(*series_keys, "source", "ts", "value")
        window_minutes = self.window_seconds // MINUTE
        if self.kind == "gauge":
            results = resample(samples, window_minutes).selectExpr(
                *series_keys, "step_ts as ts", "value"
            )
        else:
            results = compute_counter_windows(samples, window_minutes).selectExpr(
                *series_keys, "window_end as ts", f"{self.kind} as value"
            )
        return (
            results
            if self.sum_by is None
            else results.groupBy(*series_keys, "ts").agg(F.sum("value").alias("value"))
        )


class Ratio(NamedTuple):
    """Computes ``offset + scale * numerator / denominator`` for every numerator series.

    Numerators are joined to denominators on site, minute and the ``on`` labels (all labels by default). Many-to-one
    matches are allowed. If set, ``absent_numerator`` is used for minutes in which a denominator has no numerator.
    """

    numerator: Operand
    denominator: Operand
    on: Sequence[str] | None = None
    scale: float = 1
    offset: float = 0
    absent_numerator: float | None = None

    def evaluate(self, scraped: DataFrame) -> DataFrame:
        """Compute the ratio. ``outcome`` is 'unmatched' with no denominator, 'ambiguous' with several, 'undefined' if it is 0."""
        match_key = format_labels("labels")
        if self.on is not None:
            match_key = F.to_json(
                F.array(
                    F.lit(""),
                    *(F.coalesce(F.col("labels")[name], F.lit("")) for name in self.on),
                )
            )
        join_keys = ["site", "ts", "match"]
        # Aggregate denominators to one row per join key so that ambiguous matches don't fan out the join.
        denominators = self.denominator.values(scraped, match=match_key).groupBy(
            *join_keys
        )
        denominators = denominators.agg(
            *map(
                F.expr,
                ["count(*) as partners", "max(value) as divisor", "min(series) as own"],
            )
        )
        join_type = "left" if self.absent_numerator is None else "full"
        joined = self.numerator.values(scraped, match=match_key).join(
            denominators, join_keys, join_type
        )
        outcome = F.expr(
            """case when partners is null then 'unmatched' when partners > 1 then 'ambiguous'
                    when divisor = 0 then 'undefined' else 'ok' end"""
        )
        quotient = F.try_divide(
            F.coalesce("value", F.lit(self.absent_numerator)), "divisor"
        )
        value = F.when(outcome == "ok", self.offset + self.scale * quotient)
        series = F.coalesce("series", "own")
        return joined.select(
            "site",
            series.alias("series"),
            "ts",
            outcome.alias("outcome"),
            value.alias("value"),
        )


class Quantile(NamedTuple):
    """Computes a ``quantile`` for each histogram in ``buckets``. The 'le' label holds each bucket's upper bound."""

    buckets: Operand
    quantile: float

    def evaluate(self, scraped: DataFrame) -> DataFrame:
        """Compute the quantile. ``outcome`` is 'undefined' if there is no traffic or the +Inf bucket is missing."""
        buckets = self.buckets
        if buckets.sum_by is not None:
            buckets = buckets._replace(sum_by=[*buckets.sum_by, "le"])
        histogram_key = format_labels(
            "map_filter(labels, (name, text) -> name <> 'le')"
        )
        rates = buckets.values(
            scraped, series=histogram_key, le=F.col("labels")["le"]
        ).withColumnRenamed("value", "rate")
        quantiles = histogram_quantile(
            with_bucket_bound(rates), ["site", "series", "ts"], self.quantile
        )
        outcome = "if(quantile is null, 'undefined', 'ok') as outcome"
        return quantiles.selectExpr(
            "site", "series", "ts", outcome, "quantile as value"
        )
