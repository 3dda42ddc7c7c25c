"""Tests that tables which grow with the alerts, logs or outbox are never collected on the driver for a broadcast."""

import re

import pytest

from tests.support import ts_at, make_df, make_log_line, write_tables
from tocsin.jobs.metric_alerting import _filter_outside_cooldown
from tocsin.plans.catalogue import QUERIES
from tocsin.sinks.tables import AppendTable
from tocsin.streaming import repeats

# Join keys of the catalogues and of the two tables whose row counts are checked before broadcasting.
BOUNDED_KEYS = {"metric_id", "service", "site", "site, label_set, minute"}


def extract_broadcast_keys(plans):
    return {
        re.sub(r"#\d+L?", "", keys)
        for keys in re.findall(r"BroadcastHashJoin \[(.*?)\], \[", "".join(plans))
    }


@pytest.fixture
def one_alert(tmp_path):
    delivery = {
        "delivery_id": 1,
        "site": "s1",
        "endpoint": "grafana",
        "received_at": ts_at(9),
        "body": '{"status":"firing"}',
    }
    return write_tables(
        tmp_path,
        log_lines=[make_log_line(0, "error", labels={"job": "x"})],
        alert_webhooks=[delivery],
        check_readings=[{"site": "s1", "metric_id": "m", "ts": ts_at(9), "value": 9.0}],
        metric_checks=[{"metric_id": "m", "threshold": 1.0, "service": "x"}],
    )


@pytest.mark.parametrize(
    "name, options",
    [
        ("alert_email_outbox", {}),
        ("alert_log_context", {}),
        ("alert_rca_prompts", {}),
        ("alert_relevant_logs", {}),
        ("metric_anomaly_job", {}),
        ("model_root_cause_analysis", {"model": str.upper}),
        ("stream_webhook_alert_job", {}),
        ("webhook_alert_job", {}),
    ],
)
def test_alert_enrichment_broadcasts_only_bounded_tables(
    spark, one_alert, written_plans, tmp_path, name, options
):
    QUERIES[name](spark, one_alert, **options).write.parquet(f"{tmp_path}/result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
    assert extract_broadcast_keys(written_plans) <= BOUNDED_KEYS


def test_resumed_cooldown_does_not_broadcast_previous_alerts(
    spark, written_plans, tmp_path
):
    def make_alerts_df(*seconds):
        return make_df(
            spark,
            "check_readings",
            [{"site": "s1", "metric_id": "m", "ts": ts_at(time)} for time in seconds],
        )

    _filter_outside_cooldown(make_alerts_df(899, 900), make_alerts_df(0)).write.parquet(
        f"{tmp_path}/result"
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").collect()
        == make_alerts_df(900).collect()
    )
    assert not extract_broadcast_keys(written_plans)


def test_deduplicating_many_late_deliveries_does_not_broadcast_stored_ids(
    spark, service, written_plans, monkeypatch
):
    def make_deliveries_df(*delivery_ids):
        return make_df(
            spark,
            "delivery_id bigint, is_first boolean",
            [{"delivery_id": delivery_id} for delivery_id in delivery_ids],
        )

    monkeypatch.setattr(repeats, "_MOST_PROBES", 1)
    deduplicator = repeats.StreamDeduplicator(
        service, "delivery", "delivery_id", "received_at"
    )
    deduplicator.settle(make_deliveries_df(1, 2), 0)
    assert dict(deduplicator.settle(make_deliveries_df(1, 3), 1).collect()) == {
        1: False,
        3: True,
    }
    assert not extract_broadcast_keys(written_plans)


def test_rerun_does_not_broadcast_stored_keys(spark, written_plans, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/alerts")
    table.append_once(spark.range(2), ["id"])
    table.append_once(spark.range(3), ["id"])
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2]
    assert not extract_broadcast_keys(written_plans)
