"""Alert enrichment and email queuing, shared by detector and webhook alerts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tocsin.functions.text import short_hash
from tocsin.jobs.ingest import record_deliveries
from tocsin.operators.log_context import ERROR_KEYWORDS, with_logs
from tocsin.operators.mail import with_mail_content
from tocsin.operators.models import Model
from tocsin.operators.root_cause import (
    RCA_FIELDS,
    get_latest_replies,
    model_replies,
    with_analysis,
)
from tocsin.operators.routing import DEFAULT_ON_CALL, with_recipients
from tocsin.scratch import materialize, scratch_scope
from tocsin.sinks.outbox import Outbox
from tocsin.sinks.tables import AppendTable, write_in_parallel
from tocsin.sources.webhooks import firing_alerts

ALERT_KEY = ["alert_key"]

_WEBHOOK_KEY_EXPR = "concat(delivery_id, '|', alert_index)"
_RCA_SCHEMA = ", ".join(
    f"{field} {'array<string>' if field == 'remediation' else 'string'}"
    for field in RCA_FIELDS
)
ALERT_SCHEMA = f"""
    alert_key string, alert_id string, delivery_id bigint, alert_index int, site string, service string,
    metric_id string, metric_desc string, severity string, value double, threshold double, detected_by string,
    ts timestamp, logs array<string>, log_count int, rca_source string, rca struct<{_RCA_SCHEMA}>, recipients string
"""

# Summary columns for an alert's root cause analysis. Fields omitted by the model default to empty strings.
SUMMARY_EXPRS = (
    "nvl(rca.root_cause, '') as root_cause",
    "nvl(rca.confidence, '') as confidence",
    "nvl(rca.estimated_fix_time, '') as fix_time",
)


@dataclass(frozen=True)
class EnrichmentContext:
    """Inputs for analyzing and routing alerts. ``model`` takes precedence over ``recorded_replies``."""

    exported_lines: DataFrame
    rules: DataFrame
    owners: DataFrame
    recorded_replies: DataFrame | None = None
    model: Model | None = None
    on_call: str = DEFAULT_ON_CALL
    keywords: Sequence[str] = ERROR_KEYWORDS
    links: Sequence[str] = ()


def _with_alert_keys(df: DataFrame, key_expr: str) -> DataFrame:
    """Add a unique ``alert_key`` and a short ``alert_id`` for display. Both are deterministic across reruns."""
    return df.selectExpr("*", f"{key_expr} as alert_key").withColumn(
        "alert_id", short_hash("alert_key")
    )


def prepare_webhook_alerts(deliveries: DataFrame) -> DataFrame:
    """Extract firing alerts from parsed deliveries and add the keys required by ``enrich``."""
    return _with_alert_keys(firing_alerts(deliveries), _WEBHOOK_KEY_EXPR)


def prepare_check_alerts(alerts: DataFrame) -> DataFrame:
    """Add the keys required by ``enrich`` to detector alerts."""
    return _with_alert_keys(
        alerts, "to_json(struct(site, metric_id, unix_micros(ts) as ts))"
    )


def enrich(alerts: DataFrame, surroundings: EnrichmentContext) -> DataFrame:
    """Add logs, root cause analysis, recipients and email content to keyed alerts. Missing data never drops one."""
    alerts = with_logs(
        alerts, ALERT_KEY, surroundings.exported_lines, surroundings.keywords
    )
    replies = None
    if surroundings.model is not None:
        alerts = materialize(alerts)
        replies = model_replies(alerts, ALERT_KEY, surroundings.model)
    elif surroundings.recorded_replies is not None:
        replies = get_latest_replies(
            _with_alert_keys(surroundings.recorded_replies, _WEBHOOK_KEY_EXPR),
            ALERT_KEY,
        )
    analyzed = with_analysis(alerts, ALERT_KEY, surroundings.rules, replies)
    return with_mail_content(
        with_recipients(analyzed, surroundings.owners, surroundings.on_call),
        surroundings.links,
    )


class AlertHandler:
    """Enriches alerts and appends them to the ``alerts``, ``history`` and ``outbox`` tables."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self.alerts = AppendTable(spark, f"{output}/alerts", ALERT_SCHEMA)
        self.history = AppendTable(spark, f"{output}/history")
        self.outbox = Outbox(spark, output)

    def handle_check_alerts(
        self,
        alerts: DataFrame,
        surroundings: EnrichmentContext,
        batch_id: int | None = None,
    ) -> None:
        """Process detector alerts that were not suppressed by the cooldown."""
        self._handle(prepare_check_alerts(alerts), surroundings, batch_id)

    def handle_deliveries(
        self,
        deliveries: DataFrame,
        surroundings: EnrichmentContext,
        batch_id: int | None = None,
    ) -> None:
        """Process the firing alerts in parsed webhook deliveries, and record the deliveries themselves."""
        write_in_parallel(
            self.spark,
            lambda: self._handle(
                prepare_webhook_alerts(deliveries), surroundings, batch_id
            ),
            lambda: record_deliveries(deliveries, self.output, batch_id),
        )

    @scratch_scope()
    def _handle(
        self, alerts: DataFrame, surroundings: EnrichmentContext, batch_id: int | None
    ) -> None:
        """Enrich and store alerts. The ``alerts`` table is written last, so reruns can skip its rows as complete."""
        new_alerts = (
            self.alerts.without_stored(alerts, ALERT_KEY)
            if batch_id is None
            else alerts
        )
        enriched = materialize(enrich(materialize(new_alerts), surroundings))
        summaries = enriched.selectExpr(
            *ALERT_KEY,
            "alert_id",
            "site",
            "service",
            "metric_id",
            "value",
            "severity",
            "detected_by",
            "ts",
            *SUMMARY_EXPRS,
        )
        write_in_parallel(
            self.spark,
            lambda: self.history.append_once(summaries, ALERT_KEY, batch_id),
            lambda: self.outbox.queue_mails(enriched, batch_id),
        )
        self.alerts.append(enriched.to(StructType.fromDDL(ALERT_SCHEMA)), batch_id)
