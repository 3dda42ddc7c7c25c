"""Render alerts as emails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import format_utc
from tocsin.functions.text import render_template, format_fixed, lookup, or_default
from tocsin.operators.log_context import MAX_MAIL_LINES
from tocsin.operators.root_cause import RCA_FIELDS

# Subject line icon for each severity, with a default for any other severity.
MAIL_ICONS = {"critical": "🔴", "warning": "🟡", "info": "🔵"}
DEFAULT_MAIL_ICON = "⚠\ufe0f"

# Placeholders for fields missing from the model's output; unlisted fields default to '?'.
RCA_PLACEHOLDERS = {"root_cause": "Unknown", "prevention": "—", "runbook_hint": "—"}

SUBJECT_PREFIX_TEMPLATE = "[{level}] {icon} Anomaly: {service} — {metric_desc}"
SUBJECT_TEMPLATE = SUBJECT_PREFIX_TEMPLATE + " | ID: {alert_id}"
BODY_TEMPLATE = """\
{icon} {service} at {site}: {metric_desc} ({metric_id})

At {time} UTC the value was {value}, against a threshold of {threshold}.
Severity {severity}, detected by {detected_by}, alert {alert_id}.
This mail goes to {recipients}.

Root cause: {root_cause}
Confidence: {confidence}
Component: {affected_component}
Layer: {layer}
Blast radius: {blast_radius}
Why now: {why_now}
Related metrics: {related_metrics}

What to do (estimated time: {estimated_fix_time}):
{steps_text}

Prevention: {prevention}
Runbook: {runbook_hint}

From the logs:
{log_snippet}
"""


def with_mail_content(alerts: DataFrame, links: Sequence[str] = ()) -> DataFrame:
    """Add ``subject``, ``body`` and their components to alerts with an ID, logs, root cause analysis and recipients.

    Any ``links``, such as dashboard URLs, are appended to the body.
    """
    with_sections = alerts.selectExpr(
        "*",
        r"""concat_ws('\n', transform(rca.remediation, (step, index) -> concat('  ', index + 1, '. ', nvl(step, '?'))))
            as steps_text""",
        rf"""if(size(logs) = 0, '  (none)',
                concat('  > ', concat_ws('\n  > ', slice(logs, -least(size(logs), {MAX_MAIL_LINES}), {MAX_MAIL_LINES}))))
             as log_snippet""",
    )
    fields = {
        "level": F.upper("severity"),
        "icon": lookup("severity", MAIL_ICONS, DEFAULT_MAIL_ICON),
        "time": format_utc("ts"),
        "value": format_fixed("value", 4),
        "threshold": format_fixed("threshold", 4),
        **{
            field: or_default(f"rca.{field}", RCA_PLACEHOLDERS.get(field, "?"))
            for field in RCA_FIELDS
        },
    }
    body = F.concat(
        render_template(BODY_TEMPLATE, fields),
        F.lit("".join(f"\nSee {link}" for link in links)),
    )
    subjects = {
        "subject_head": render_template(SUBJECT_PREFIX_TEMPLATE, fields),
        "subject": render_template(SUBJECT_TEMPLATE, fields),
    }
    return with_sections.withColumns(subjects | {"body": body})
