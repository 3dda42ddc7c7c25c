"""Declarative, user-defined checks evaluated on scraped samples.

A definition is a JSON object. It selects the series of one ``metric`` whose labels satisfy its ``matchers``, a list of
``[label, operator, operand]``. Each series is evaluated at every minute boundary over the last ``window_seconds``: the
latest value if ``kind`` is 'gauge', otherwise the counter 'rate' or 'increase'. ``combine`` aggregates a site's results
into the value of the check ``metric_id``, which is then multiplied by ``scale``. ``threshold``, ``severity``,
``service`` and ``description`` have the same meaning as in the catalogue of polled checks.

If ``kind`` is 'ratio' or 'quantile', the definition instead has the fields of that formula in ``operators.formulas``.
A site's value is then the maximum across its series, and without a ``threshold`` the check raises no alerts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import MINUTE
from tocsin.functions.evaluation import empty_df
from tocsin.functions.labels import LabelMatcher
from tocsin.functions.patterns import is_valid_regex
from tocsin.functions.text import UNKNOWN, lookup
from tocsin.operators.detectors import CHECK_KEYS
from tocsin.operators.formulas import Operand, Quantile, Ratio
from tocsin.operators.series import (
    compute_counter_windows,
    select_finite_samples,
    resample,
)
from tocsin.scratch import materialize

CHECK_KINDS = ("gauge", "rate", "increase")
AGGREGATIONS = {"maximum": F.max, "minimum": F.min, "sum": F.sum, "mean": F.avg}
FORMULA_TYPES = {"ratio": Ratio, "quantile": Quantile}

_RESULT_SCHEMA = "site string, metric_id string, series string, ts timestamp, outcome string, value double"
_CATALOGUE_SCHEMA = "metric_id string, threshold double, severity string, service string, description string"


class CheckDefinition(NamedTuple):
    metric_id: str
    metric: str
    kind: str
    window_seconds: int
    combine: str
    threshold: float
    service: str
    severity: str = "warning"
    description: str = ""
    matchers: Sequence[Sequence[str]] = ()
    scale: float = 1

    def selects(self) -> Column:
        """Return a predicate for the scraped rows that match this check's metric and label matchers."""
        conditions = (
            matcher.holds_for(F.col("labels")[matcher.label])
            for matcher in map(LabelMatcher._make, self.matchers)
        )
        return reduce(and_, conditions, F.col("metric") == self.metric)


class _FormulaCheck(NamedTuple):
    """The fields of a formula check definition that are not part of the formula itself."""

    metric_id: str
    kind: str
    threshold: float | None = None
    service: str = UNKNOWN
    severity: str = "warning"
    description: str = ""


def _is_valid_matcher(spark: SparkSession, matcher: object) -> bool:
    match matcher:
        case [str(), "=" | "!=", str()]:
            return True
        case [str(), "=~" | "!~", pattern]:
            return is_valid_regex(spark, pattern)
    return False


def _is_valid_field(spark: SparkSession, name: str, value: object) -> bool:
    match name:
        case "combine":
            return value in list(AGGREGATIONS)
        case "window_seconds":
            return type(value) is int and value > 0 and value % MINUTE == 0
        case "threshold" | "scale" | "offset" | "absent_numerator":
            return type(value) in (int, float) and math.isfinite(value)
        case "quantile":
            return type(value) in (int, float) and 0 < value <= 1
        case "matchers":
            return isinstance(value, list) and all(
                _is_valid_matcher(spark, matcher) for matcher in value
            )
        case "on" | "sum_by":
            return isinstance(value, list) and all(
                isinstance(label, str) for label in value
            )
        case "numerator" | "denominator" | "buckets":
            return _get_validation_error(spark, value, Operand) is None
    return isinstance(value, str)


def _get_validation_error(
    spark: SparkSession, definition: object, *definition_types: type[NamedTuple]
) -> str | None:
    """Validate a definition against the fields of the given types. Return an error message, or None if it is valid."""
    if not isinstance(definition, dict):
        return "is not an object"
    field_names = [
        name for definition_type in definition_types for name in definition_type._fields
    ]
    optional_fields = {
        name
        for definition_type in definition_types
        for name in definition_type._field_defaults
    }
    if mismatched_fields := sorted(
        (definition.keys() | optional_fields) ^ set(field_names)
    ):
        return f"has missing or unknown fields: {', '.join(mismatched_fields)}"
    is_valid = {
        name: _is_valid_field(spark, name, definition[name])
        for name in field_names
        if name in definition
    }
    is_valid["kind"] = (
        _FormulaCheck in definition_types or definition["kind"] in CHECK_KINDS
    )
    invalid_fields = [name for name in is_valid if not is_valid[name]]
    return f"has an invalid {' and '.join(invalid_fields)}" if invalid_fields else None


def _get_definition_types(definition: object) -> tuple[type[NamedTuple], ...]:
    kind = definition.get("kind") if isinstance(definition, dict) else None
    return (
        (_FormulaCheck, FORMULA_TYPES[kind])
        if kind in list(FORMULA_TYPES)
        else (CheckDefinition,)
    )


def _parse_definition(
    definition_type: type[NamedTuple], definition: dict
) -> NamedTuple:
    fields = {
        name: definition[name] for name in definition_type._fields if name in definition
    }
    return definition_type(
        **{
            name: Operand(**value) if isinstance(value, dict) else value
            for name, value in fields.items()
        }
    )


def _to_catalogue_row(check: CheckDefinition | _FormulaCheck) -> tuple:
    threshold = None if check.threshold is None else float(check.threshold)
    return (
        check.metric_id,
        threshold,
        check.severity,
        check.service,
        check.description or check.metric_id,
    )


class DeclaredChecks:
    """Parsed check definitions, with the valid ones in ``catalogue`` and the validation errors in ``problems``.

    Windows must be a whole number of minutes. If several valid definitions share an id, the first is used.
    """

    def __init__(self, spark: SparkSession, definitions: object):
        if not isinstance(definitions, list):
            raise ValueError("check definitions must come as a JSON list")
        self._checks: dict[str, CheckDefinition | _FormulaCheck] = {}
        self._formulas: dict[str, Ratio | Quantile] = {}
        errors = []
        for position, definition in enumerate(definitions, start=1):
            name = str(
                isinstance(definition, dict)
                and definition.get("metric_id")
                or f"definition {position}"
            )
            types = _get_definition_types(definition)
            if error := _get_validation_error(spark, definition, *types) or (
                name in self._checks and "is defined twice"
            ):
                errors.append((name, error))
            else:
                self._checks[name], *formulas = (
                    _parse_definition(definition_type, definition)
                    for definition_type in types
                )
                self._formulas |= {name: formula for formula in formulas}
        catalogue_rows = list(map(_to_catalogue_row, self._checks.values()))
        self.catalogue = materialize(
            spark.createDataFrame(catalogue_rows, _CATALOGUE_SCHEMA).coalesce(1)
        )
        self.problems = materialize(
            spark.createDataFrame(errors, "metric_id string, problem string").coalesce(
                1
            )
        )

    def formula_results(self, scraped: DataFrame) -> DataFrame:
        """Return the ``outcome`` per site, formula, ``series`` and minute, with a ``value`` where it is 'ok'."""
        results = (
            formula.evaluate(scraped).withColumn("metric_id", F.lit(name))
            for name, formula in self._formulas.items()
        )
        return reduce(
            DataFrame.unionByName,
            results,
            empty_df(scraped.sparkSession, _RESULT_SCHEMA),
        )

    def values(self, scraped: DataFrame, formula_results: DataFrame) -> DataFrame:
        """Return the ``series_count`` and aggregated ``value`` for each site, check and minute that has results.

        Gauge checks with the same window share a single scan of the samples, as do counter checks.
        """
        check_groups = defaultdict(list)
        for check in self._checks.values():
            if isinstance(check, CheckDefinition):
                check_groups[check.kind == "gauge", check.window_seconds].append(check)
        formula_values = formula_results.filter("outcome = 'ok'").groupBy(
            *CHECK_KEYS, "ts"
        )
        formula_values = formula_values.agg(
            F.count("*").alias("series_count"), F.max("value").alias("value")
        )
        return reduce(
            DataFrame.unionByName,
            (_evaluate_checks(scraped, checks) for checks in check_groups.values()),
            formula_values,
        )


def summarize_unmatched_series(formula_results: DataFrame) -> DataFrame:
    """Return the unmatched and ambiguous series, with the ``minutes`` affected and their first and last timestamps."""
    failed_matches = formula_results.filter(
        "outcome in ('unmatched', 'ambiguous')"
    ).groupBy(*CHECK_KEYS, "series", "outcome")
    return failed_matches.agg(
        F.count("*").alias("minutes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def _evaluate_checks(scraped: DataFrame, checks: list[CheckDefinition]) -> DataFrame:
    def field_equals(field: str, value: str) -> Column:
        return F.col("metric_id").isin(
            [check.metric_id for check in checks if getattr(check, field) == value]
        )

    # Explode each sample into one row per matching check, keyed by that check's id.
    matching_ids = F.array_compact(
        F.array(*(F.when(check.selects(), check.metric_id) for check in checks))
    )
    filtered = scraped.filter(F.col("metric").isin([check.metric for check in checks]))
    samples = select_finite_samples(
        filtered.withColumn("metric", F.explode(matching_ids))
    ).withColumnRenamed("metric", "metric_id")
    window_minutes = checks[0].window_seconds // MINUTE
    if checks[0].kind == "gauge":
        results = resample(samples, window_minutes).withColumnRenamed("step_ts", "ts")
    else:
        counter_value = F.when(field_equals("kind", "rate"), F.col("rate")).otherwise(
            F.col("increase")
        )
        results = compute_counter_windows(samples, window_minutes).withColumns(
            {"ts": F.col("window_end"), "value": counter_value}
        )
    aggregated = F.coalesce(
        *(
            F.when(field_equals("combine", name), agg_func("value"))
            for name, agg_func in AGGREGATIONS.items()
        )
    )
    scale = lookup(
        "metric_id", {check.metric_id: float(check.scale) for check in checks}
    )
    return results.groupBy(*CHECK_KEYS, "ts").agg(
        F.count("*").alias("series_count"), (scale * aggregated).alias("value")
    )
