import json
from pathlib import Path

import pytest

from tests.support import assert_same_rows, ts_at, rows_of, to_sorted_tuples
from tocsin.operators import raw_checks
from tocsin.operators.declared_checks import DeclaredChecks
from tocsin.operators.detectors import READING_COLUMNS
from tocsin.plans.raw_series import formula_check_job
from tocsin.sources.tables import load

LOAD_FORMULA = {
    "metric_id": "load",
    "kind": "ratio",
    "on": ["pool"],
    "numerator": {"metric": "jobs", "kind": "gauge", "window_seconds": 60},
    "denominator": {"metric": "workers", "kind": "gauge", "window_seconds": 60},
    "threshold": 3,
}


def test_declared_stock_checks_match_built_in_checks(spark, small_data):
    definitions = json.loads(
        (Path(__file__).parents[1] / "examples/stock_checks.json").read_text()
    )
    declared_checks = DeclaredChecks(spark, definitions)
    metric_ids = [definition["metric_id"] for definition in definitions]
    # Built-in gauge checks emit one value per scrape and declared checks one per minute, so truncate scrape times.
    samples_df = load(spark, small_data, "metric_samples").selectExpr(
        "* except (ts)", "date_trunc('minute', ts) as ts"
    )
    expected = rows_of(
        raw_checks.compute_check_readings(
            samples_df, {name: raw_checks.FORMULAS[name] for name in metric_ids}
        )
    )
    for definition in definitions:
        for operand in ("numerator", "denominator"):
            if definition.get(operand, {}).get("kind") == "gauge":
                definition[operand]["window_seconds"] = 60
    per_scrape_checks = DeclaredChecks(spark, definitions)
    assert declared_checks.problems.isEmpty() and {
        row["metric_id"] for row in expected
    } == set(metric_ids)
    assert_same_rows(
        rows_of(
            per_scrape_checks.values(
                samples_df, per_scrape_checks.formula_results(samples_df)
            ),
            *READING_COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize(
    "change, problem",
    [
        ({"on": "pool", "scale": "2"}, "has an invalid on and scale"),
        (
            {"numerator": {"metric": "jobs", "kind": "ratio"}},
            "has an invalid numerator",
        ),
        ({"denominator": {"metric": "workers"}}, "has an invalid denominator"),
        (
            {"kind": "quantile"},
            "has missing or unknown fields: buckets, denominator, numerator, on, quantile",
        ),
    ],
)
def test_invalid_formula_is_reported(spark, change, problem):
    assert to_sorted_tuples(
        DeclaredChecks(spark, [LOAD_FORMULA | change]).problems
    ) == [("load", problem)]
