"""Parse JSON log store responses, which contain labelled streams of ``[time, line]`` entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import from_nanos
from tocsin.functions.documents import with_parsed_json
from tocsin.functions.text import or_default, strip

BODY_SCHEMA = """
    status string,
    data struct<result array<struct<
        stream struct<host string, container_name string, source string, compose_service string>,
        values array<array<string>>>>>
"""

ENTRY_KEY = ["response_id", "stream_index", "entry_index"]
LINE_COLUMNS = [
    "host",
    "container",
    "source",
    "compose_service",
    "ts_ns",
    "ts",
    "message",
]

# Reasons for rejecting an entire response. Individual entries are rejected with 'bad_time' or 'no_line'.
RESPONSE_FAILURE_REASONS = ("no_body", "unreadable_body", "unsuccessful")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into a ``streams`` array, or set ``failure`` and ``failed_body`` if it failed."""
    return with_parsed_json(responses, "body", BODY_SCHEMA).selectExpr(
        "* except (body, document)",
        """case when body is null then 'no_body'
                when document is null then 'unreadable_body'
                when document.status is distinct from 'success' then 'unsuccessful' end as failure""",
        "if(document.status = 'success', null, body) as failed_body",
        "if(document.status = 'success', document.data.result, null) as streams",
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Return one row per entry of a successful response, and one row per failed response.

    ``reason`` is null for valid entries and identifies the error otherwise. Indexes are zero-based and include invalid
    entries, so they match positions in the original body.
    """
    entries = (
        parse_responses(responses)
        .selectExpr("*", "posexplode_outer(streams) as (stream_index, result)")
        .selectExpr("* except (streams, result)", "result.*")
        .selectExpr(
            "* except (values)", "posexplode_outer(values) as (entry_index, entry)"
        )
        .filter("failure is not null or entry_index is not null")
        .selectExpr(
            "*",
            r"if(get(entry, 0) rlike r'\A[0-9]+\z', try_cast(get(entry, 0) as bigint), null) as ts_ns",
        )
    )
    entry_error = "case when ts_ns is null then 'bad_time' when get(entry, 1) is null then 'no_line' end"
    return entries.select(
        *ENTRY_KEY,
        or_default("stream.host").alias("host"),
        or_default("stream.container_name").alias("container"),
        or_default("stream.source").alias("source"),
        or_default("stream.compose_service").alias("compose_service"),
        "ts_ns",
        from_nanos("ts_ns").alias("ts"),
        strip(F.get("entry", 1)).alias("message"),
        "fetched_at",
        F.expr(f"coalesce(failure, {entry_error}) as reason"),
        F.expr(
            f"if(failure is null and {entry_error} is not null, to_json(entry), failed_body) as rejected_text"
        ),
    )


def select_valid_lines(entries: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the valid log lines from flattened entries."""
    return entries.filter("reason is null").select(
        *ENTRY_KEY, *LINE_COLUMNS, *extra_cols
    )


def select_rejected_entries(entries: DataFrame) -> DataFrame:
    """Select failed responses and invalid entries from flattened entries, with the reason and the rejected text."""
    return entries.filter("reason is not null").select(
        *ENTRY_KEY, "fetched_at", "reason", "rejected_text"
    )
