import json
import re

import pytest

from tests.support import (
    assert_same_rows,
    ts_at,
    make_df,
    make_log_line,
    nanos_at,
    select_keys,
    rows_of,
    run_named_sql,
    to_sorted_tuples,
)
from tocsin.operators.log_context import get_context_lines, select_relevant_logs
from tocsin.operators.root_cause import RCA_FIELDS
from tocsin.operators.routing import with_recipients
from tocsin.plans import alert_handling

ALERT_KEY = ("delivery_id", "alert_index")


def index_by_alert(rows):
    return {(row["delivery_id"], row["alert_index"]): row for row in rows}


def assert_deterministic_columns_match(rows, data_dir):
    expected = run_named_sql("handled_webhook_alerts", data_dir)
    common_columns = [name for name in rows[0] if name in expected[0]]
    assert_same_rows(
        select_keys(rows, *common_columns), select_keys(expected, *common_columns)
    )


@pytest.mark.parametrize("limit", [1, 1000])
def test_lookback_bounds_are_inclusive_with_nanosecond_precision(
    spark, max_group_rows, limit
):
    max_group_rows(limit)
    service_labels = {"service": "api"}
    other_labels = {"job": "anything"}
    timestamps = {
        "early": nanos_at(30) - 1,
        "first": nanos_at(30),
        "last": nanos_at(930),
        "late": nanos_at(930) + 1,
    }
    lines = [
        make_log_line(0, name, ts_ns=ts_ns, labels=service_labels)
        for name, ts_ns in timestamps.items()
    ] + [make_log_line(2000, "other", labels=other_labels)]
    alerts = [
        {"id": alert_id, "site": "s1", "service": "api", "ts": ts_at(seconds)}
        for alert_id, seconds in enumerate([930, 2001, 9000])
    ]
    context_df = get_context_lines(
        make_df(spark, "id int, site string, service string, ts timestamp", alerts),
        ["id"],
        make_df(spark, "log_lines", lines),
    )
    assert to_sorted_tuples(context_df, "id", "place", "selector", "message") == [
        (0, 1, 1, "last"),
        (0, 2, 1, "first"),
        (1, 1, 6, "other"),
    ]
    relevant_df = select_relevant_logs(context_df, ["id"], keywords=["FIRST"])
    assert to_sorted_tuples(relevant_df.select("id", "logs.message")) == [
        (0, ["first"]),
        (1, ["other"]),
    ]


def test_routes_to_on_call_when_default_owner_is_missing(spark):
    alerts_df = make_df(spark, "service string", [{"service": "api"}])
    routed_df = with_recipients(
        alerts_df,
        make_df(spark, "service_owners", []),
        on_call="b@x.example,, a@x.example",
    )
    assert to_sorted_tuples(routed_df, "recipients") == [("a@x.example, b@x.example",)]


def test_prompts_include_alert_details_logs_and_rca_fields(spark, awkward_data):
    prompts = rows_of(alert_handling.alert_rca_prompts(spark, awkward_data))
    assert_deterministic_columns_match(prompts, awkward_data)
    alerts = index_by_alert(run_named_sql("ingest_alert_webhooks", awkward_data))
    for key, row in index_by_alert(prompts).items():
        details = [
            alerts[key][name]
            for name in (
                "service",
                "metric_desc",
                "metric_id",
                "severity",
                "detected_by",
            )
        ]
        expected_parts = [
            *details,
            "0.0000",
            f"{alerts[key]['ts']:%Y-%m-%d %H:%M:%S}",
            row["log_sample"],
            "JSON",
            *RCA_FIELDS,
        ]
        assert all(part in row["prompt"] for part in expected_parts)


def test_model_failures_are_isolated_per_alert(spark, awkward_data):
    # Depending on the service, the stub returns a JSON reply, plain text or None, or raises.
    def stub_model(prompt):
        service = re.search(r"(?m)^Service: (.*)$", prompt).group(1)
        return {
            "api": f"Well: {json.dumps({'root_cause': 'from the model'})}",
            "db": "No idea.",
            "API": None,
        }[service]

    analyses = index_by_alert(
        rows_of(
            alert_handling.alert_rca_with_fallback(
                spark, awkward_data, model=stub_model
            )
        )
    )
    rule_analyses = index_by_alert(run_named_sql("alert_rule_rca", awkward_data))
    assert analyses.keys() == rule_analyses.keys()
    for key, row in analyses.items():
        outcome = {"api": "ok", "db": "no_json"}.get(
            rule_analyses[key]["affected_component"], "call_failed"
        )
        expected = (
            ("model", "from the model", None)
            if outcome == "ok"
            else ("rules", rule_analyses[key]["root_cause"], "low")
        )
        assert (
            row["reply_outcome"],
            row["rca_source"],
            row["root_cause"],
            row["confidence"],
        ) == (outcome, *expected)
