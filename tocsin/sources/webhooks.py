"""Parse alert webhook deliveries in the Grafana and Alertmanager payload formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.documents import with_parsed_json
from tocsin.functions.text import lookup, or_default

_ALERT_SCHEMA = """
    status string,
    labels struct<alertname string, service string, job string, severity string>,
    annotations struct<summary string>
"""
BODY_SCHEMA = f"alerts array<struct<{_ALERT_SCHEMA}>>, {_ALERT_SCHEMA}"

WEBHOOK_ALERT_KEY = ["delivery_id", "alert_index"]

# Per-endpoint defaults for alerts with a missing name or summary.
DEFAULT_NAMES = {"grafana": "grafana_alert", "alertmanager": "alert"}
DEFAULT_SUMMARIES = {"grafana": "Grafana Alert", "alertmanager": "Alert"}


def parse_deliveries(webhooks: DataFrame) -> DataFrame:
    """Deduplicate deliveries and parse each into an ``alerts`` array, or set ``reason`` if it is invalid.

    The 'grafana' endpoint also accepts a single alert that is not wrapped in an array.
    """
    parsed = with_parsed_json(
        webhooks.dropDuplicates(["delivery_id"]), "body", BODY_SCHEMA
    )
    reason = (
        F.when(F.isnull("body"), "no_body")
        .when(F.isnull("document"), "unreadable_body")
        .when(~F.col("endpoint").isin(*DEFAULT_NAMES), "unknown_endpoint")
    )
    bare_alert = "if(endpoint = 'grafana', array(struct(document.status, document.labels, document.annotations)), null)"
    return parsed.withColumn("reason", reason).selectExpr(
        "delivery_id",
        "site",
        "endpoint",
        "received_at",
        f"if(reason is null, coalesce(document.alerts, {bare_alert}), null) as alerts",
        "reason",
        "if(reason is null, null, body) as failed_body",
    )


def select_invalid_deliveries(deliveries: DataFrame) -> DataFrame:
    """Select invalid deliveries, with the rejection reason and the raw body."""
    return deliveries.filter("reason is not null").drop("alerts")


def count_firing_alerts(deliveries: DataFrame) -> DataFrame:
    """Count the firing alerts in each delivery, including deliveries with none."""
    return deliveries.selectExpr(
        "delivery_id",
        "site",
        "endpoint",
        "received_at",
        "coalesce(array_size(filter(alerts, alert -> alert.status = 'firing')), 0) as alerts_queued",
    )


def firing_alerts(deliveries: DataFrame) -> DataFrame:
    """Return one row per firing alert, using the same schema as metric detector alerts."""
    alerts = deliveries.selectExpr(
        "*", "posexplode(alerts) as (alert_index, alert)"
    ).filter("alert.status = 'firing'")
    return alerts.select(
        *WEBHOOK_ALERT_KEY,
        "site",
        or_default(F.coalesce("alert.labels.service", "alert.labels.job")).alias(
            "service"
        ),
        F.coalesce("alert.labels.alertname", lookup("endpoint", DEFAULT_NAMES)).alias(
            "metric_id"
        ),
        F.coalesce(
            "alert.annotations.summary", lookup("endpoint", DEFAULT_SUMMARIES)
        ).alias("metric_desc"),
        or_default("alert.labels.severity", "warning").alias("severity"),
        F.lit(0.0).alias("value"),
        F.lit(0.0).alias("threshold"),
        F.col("endpoint").alias("detected_by"),
        F.col("received_at").alias("ts"),
    )
