"""Alert enrichment and routing: log context, root cause, recipients and email, as single steps and end-to-end jobs.

Jobs read their catalogues from the ``catalogues`` directory if given, and otherwise from the data directory.
``keywords`` select the log lines attached to an alert, and ``links`` are appended to its email.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.jobs.alert_handling import (
    SUMMARY_EXPRS,
    AlertHandler,
    enrich,
    prepare_webhook_alerts,
)
from tocsin.jobs.deliveries import MESSAGE_KEY, DeliveryLedger
from tocsin.jobs.metric_alerting import MetricAlerting
from tocsin.operators import log_context, root_cause, status
from tocsin.operators.cooldown import apply_cooldown
from tocsin.operators.detectors import CHECK_KEYS, flag_readings
from tocsin.operators.log_context import ERROR_KEYWORDS
from tocsin.operators.models import Model
from tocsin.operators.routing import DEFAULT_ON_CALL, with_recipients
from tocsin.plans.inputs import (
    new_rows,
    resolve_output_folder,
    load_polls,
    surroundings,
    load_webhook_alerts,
)
from tocsin.scratch import materialize
from tocsin.sinks.outbox import Outbox
from tocsin.sources.tables import load, table_path
from tocsin.sources.webhooks import WEBHOOK_ALERT_KEY, parse_deliveries

# Columns that the jobs return for each processed alert.
CHECK_ALERT_REPORT_COLUMNS = [
    *CHECK_KEYS,
    *("ts", "alert_id", "service", "value", "threshold", "severity", "detected_by"),
    *("log_count", "rca.root_cause", "recipients"),
]
WEBHOOK_ALERT_REPORT_COLUMNS = [
    *WEBHOOK_ALERT_KEY,
    *("alert_id", "site", "service", "metric_id", "severity", "ts"),
    *("log_count", "rca_source", *SUMMARY_EXPRS, "recipients"),
]


def metric_anomaly_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    catalogues: str | None = None,
    on_call: str = DEFAULT_ON_CALL,
    model: Model | None = None,
    keywords: Sequence[str] = ERROR_KEYWORDS,
    links: Sequence[str] = (),
) -> DataFrame:
    """Run three anomaly detectors on all readings, suppress repeat alerts, and queue an enriched email per alert.

    Rerunning with the same ``output`` processes new readings incrementally.
    """
    checks = load(spark, catalogues or data_dir, "metric_checks")
    handler = AlertHandler(spark, resolve_output_folder(spark, output))
    context = surroundings(
        spark,
        data_dir,
        catalogues,
        on_call=on_call,
        model=model,
        keywords=keywords,
        links=links,
    )
    if output:
        with new_rows(
            spark, data_dir, "check_readings", output, "check_alerts"
        ) as new_readings:
            MetricAlerting(handler).advance(
                new_readings, load_polls(spark, data_dir), checks, context
            )
    else:
        handler.handle_check_alerts(
            apply_cooldown(flag_readings(load_polls(spark, data_dir), checks)), context
        )
    return (
        handler.alerts.read()
        .filter("delivery_id is null")
        .selectExpr(CHECK_ALERT_REPORT_COLUMNS)
    )


def webhook_alert_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    catalogues: str | None = None,
    on_call: str = DEFAULT_ON_CALL,
    model: Model | None = None,
    keywords: Sequence[str] = ERROR_KEYWORDS,
    links: Sequence[str] = (),
) -> DataFrame:
    """Queue an email with logs and root cause analysis for every firing webhook alert."""
    handler = AlertHandler(spark, resolve_output_folder(spark, output))
    options = {"on_call": on_call, "model": model, "keywords": keywords, "links": links}
    context = surroundings(
        spark, data_dir, catalogues, recorded_replies=True, **options
    )
    with new_rows(
        spark, data_dir, "alert_webhooks", output, "webhook_alerts"
    ) as deliveries:
        handler.handle_deliveries(parse_deliveries(deliveries), context)
    return (
        handler.alerts.read()
        .filter("delivery_id is not null")
        .selectExpr(WEBHOOK_ALERT_REPORT_COLUMNS)
    )


def alert_log_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preceding fifteen minutes of service logs for each webhook alert, trying label selectors in order."""
    return log_context.get_context_lines(
        load_webhook_alerts(spark, data_dir),
        WEBHOOK_ALERT_KEY,
        load(spark, data_dir, "log_lines"),
    )


def alert_relevant_logs(
    spark: SparkSession, data_dir: str, *, keywords: Sequence[str] = ERROR_KEYWORDS
) -> DataFrame:
    """Filter each alert's log context by error keywords, falling back to a few recent lines if none match."""
    relevant_logs = log_context.select_relevant_logs(
        alert_log_context(spark, data_dir), WEBHOOK_ALERT_KEY, keywords
    )
    return log_context.explode_relevant_logs(relevant_logs, WEBHOOK_ALERT_KEY)


def alert_rule_rca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each webhook alert's rule-based root cause analysis by alert name; this needs no model and never fails."""
    analysed = root_cause.with_rule_analysis(
        load_webhook_alerts(spark, data_dir), load(spark, data_dir, "rca_rules")
    )
    return analysed.select(*WEBHOOK_ALERT_KEY, "rca.*")


def _load_alerts_with_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_context.with_logs(
        load_webhook_alerts(spark, data_dir),
        WEBHOOK_ALERT_KEY,
        load(spark, data_dir, "log_lines"),
    )


def alert_rca_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the root cause analysis prompt for each webhook alert, without calling a language model."""
    prompts = root_cause.with_prompt(_load_alerts_with_logs(spark, data_dir))
    return prompts.select(*WEBHOOK_ALERT_KEY, "log_count", "log_sample", "prompt")


def parse_rca_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text model replies into structured analyses, reporting the reason when parsing fails."""
    return root_cause.parse_replies(load(spark, data_dir, "model_replies")).select(
        "reply_id", "outcome", "answer.*"
    )


def _build_alert_analyses(
    spark: SparkSession, data_dir: str, replies: DataFrame
) -> DataFrame:
    rules = load(spark, data_dir, "rca_rules")
    analysed = root_cause.with_analysis(
        load_webhook_alerts(spark, data_dir), WEBHOOK_ALERT_KEY, rules, replies
    )
    return analysed.select(*WEBHOOK_ALERT_KEY, "rca_source", "reply_outcome", "rca.*")


def alert_rca_with_fallback(
    spark: SparkSession, data_dir: str, *, model: Model | None = None
) -> DataFrame:
    """Analyse each webhook alert using ``model`` if given, else its latest recorded reply; fall back to the rules."""
    if model is not None:
        return model_root_cause_analysis(spark, data_dir, model=model)
    return _build_alert_analyses(
        spark,
        data_dir,
        root_cause.get_latest_replies(
            load(spark, data_dir, "model_replies"), WEBHOOK_ALERT_KEY
        ),
    )


def model_root_cause_analysis(
    spark: SparkSession, data_dir: str, *, model: Model
) -> DataFrame:
    """Query a language model for each webhook alert's root cause; fall back to rules on errors or invalid replies."""
    return _build_alert_analyses(
        spark,
        data_dir,
        root_cause.model_replies(
            _load_alerts_with_logs(spark, data_dir), WEBHOOK_ALERT_KEY, model
        ),
    )


def alert_recipients(
    spark: SparkSession, data_dir: str, *, on_call: str = DEFAULT_ON_CALL
) -> DataFrame:
    """Route each webhook alert to its service owners and the on-call contact."""
    routed = with_recipients(
        load_webhook_alerts(spark, data_dir),
        load(spark, data_dir, "service_owners"),
        on_call,
    )
    return routed.select(
        *WEBHOOK_ALERT_KEY, F.explode("recipient_list").alias("recipient"), "service"
    )


def alert_email_outbox(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    catalogues: str | None = None,
    on_call: str = DEFAULT_ON_CALL,
    model: Model | None = None,
    keywords: Sequence[str] = ERROR_KEYWORDS,
    links: Sequence[str] = (),
) -> DataFrame:
    """Render one email per webhook alert and queue it in the outbox."""
    alerts = prepare_webhook_alerts(
        parse_deliveries(load(spark, data_dir, "alert_webhooks"))
    )
    email_cols = [
        "alert_id",
        "recipients",
        "subject_head",
        "subject",
        "steps_text",
        "log_snippet",
        "body",
    ]
    options = {"on_call": on_call, "model": model, "keywords": keywords, "links": links}
    enriched = enrich(
        alerts,
        surroundings(spark, data_dir, catalogues, recorded_replies=True, **options),
    )
    emails = materialize(
        enriched.select(*WEBHOOK_ALERT_KEY, *email_cols, "alert_key", "ts")
    )
    Outbox(spark, resolve_output_folder(spark, output)).queue_mails(emails)
    return emails.drop("alert_key", "ts")


def outbox_receipt_job(
    spark: SparkSession,
    data_dir: str,
    *,
    outboxes: Sequence[str],
    output: str | None = None,
) -> DataFrame:
    """Reconcile ``delivery_receipts`` with queued messages to determine which were sent and which need a retry.

    ``outboxes`` are the output directories of the jobs that queued them. A missing receipts table is treated as empty.
    Each run processes only new messages and new receipt files.
    """
    if not outboxes:
        raise ValueError("name at least one folder with an outbox")
    ledger = DeliveryLedger(spark, resolve_output_folder(spark, output))
    ledger.catch_up(outboxes, table_path(data_dir, "delivery_receipts"))
    return ledger.read().select(
        *MESSAGE_KEY, "alert_count", "attempts", "last_status", "state"
    )


def recent_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's fifty latest anomalies from checks and webhooks, with their rule-based root causes."""
    display_cols = ["ts", "service", "metric_id", "value", "severity", "detected_by"]
    flagged = flag_readings(
        load_polls(spark, data_dir),
        load(spark, data_dir, "metric_checks"),
        isolation=False,
    )
    detected = apply_cooldown(flagged).select("site", "threshold", *display_cols)
    latest = status.get_latest_anomalies(
        detected.union(load_webhook_alerts(spark, data_dir).select(detected.columns))
    )
    analysed = root_cause.with_rule_analysis(latest, load(spark, data_dir, "rca_rules"))
    return analysed.selectExpr(
        "site", "place", *display_cols, *SUMMARY_EXPRS, "on_dashboard"
    )
