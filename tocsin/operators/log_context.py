"""Enrich alerts with log context: the latest lines from each alert's service.

Sites label their logs differently, so selectors are tried in order until one matches a line in the lookback window.
A channel is the set of lines matched for one (site, selector, service) combination.

A busy site has both many alerts and many lines, and a range join of the two would scale with their product. Lines
are therefore first counted per minute, without their text. The counts determine each alert's channel and how far
back it must read. Only those minutes are fetched, and each alert then selects its lines by row number.

The joins use explicit strategy hints. Spark would estimate input sizes from a few well-compressed files, ignoring
the rows exploded from them, and collect tables on the driver that grow with alert and log volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import MINUTE, NANOS_PER_SECOND, floor_div, to_nanos
from tocsin.functions.text import sql_literal
from tocsin.operators.log_lines import filter_lines
from tocsin.operators.ordering import as_of_join_latest, top_n_per_group
from tocsin.operators.skew import get_max_group_rows
from tocsin.scratch import materialize

LOOKBACK_MINUTES = 15

# Selectors in priority order: a label, and how it is matched against the service name.
SELECTORS = {
    1: ("service", "equals"),
    2: ("job", "equals"),
    3: ("job", "contains"),
    4: ("container", "contains"),
    5: ("app", "equals"),
    6: ("job", "any"),
}

# Maximum lines per alert; halved for the catch-all selector, whose lines may be unrelated to the service.
MAX_CONTEXT_LINES = 60

# Keywords that mark a line as relevant, and the line limits with and without a keyword match.
ERROR_KEYWORDS = (
    "error",
    "fatal",
    "panic",
    "exception",
    "oomkilled",
    "timeout",
    "deadlock",
    "connection refused",
    "out of memory",
    "segfault",
    "kill",
    "failed",
    "critical",
)
MAX_RELEVANT_LINES = 30
MAX_FALLBACK_LINES = 10

# Maximum lines shown in an email, taken from the end of the selected lines.
MAX_MAIL_LINES = 10

# Time range of a channel that one task sorts, in nanoseconds: by default, and when a minute is too large for one task.
_BAND_NANOS = MINUTE * NANOS_PER_SECOND
_SKEWED_BAND_NANOS = NANOS_PER_SECOND // 10

# Up to this many alerting sites, lines outside their time ranges are dropped on read. Otherwise they are counted too.
_MAX_BROADCAST_SITES = 100_000

# Likewise, up to this many requested minutes are broadcast, so that no other lines are shuffled.
_MAX_BROADCAST_MINUTES = 100_000

_SELECTOR_LABELS = list(dict.fromkeys(label for label, _ in SELECTORS.values()))

# The catch-all selector applies to every service of a site, so its channel is flagged instead of keyed by a service.
_AUDIENCE_KEYS = ["site", "for_all", "service"]
_CHANNEL_KEYS = ["site", "selector", "service"]


def _match_service_substrings(
    label_values: DataFrame, services: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Match each label ``text`` to every ``service`` of the same site that it contains.

    Each text is exploded into all substrings of the service name ``lengths``, which turns the match into an equi-join.
    """
    return (
        label_values.selectExpr(
            "*",
            f"explode(cast(array({', '.join(map(str, lengths))}) as array<int>)) as size",
        )
        .filter("size <= length(text)")
        .selectExpr("*", "explode(sequence(1, length(text) - size + 1)) as start")
        .selectExpr("site", "text", "substring(text, start, size) as service", "start")
        .filter("start = locate(service, text)")
        .join(services.hint("merge"), ["site", "service"], "semi")
        .drop("start")
    )


def _channel_minutes(
    lines: DataFrame, services: DataFrame, service_lengths: Sequence[int]
) -> DataFrame:
    """Count lines per label set and minute, and emit each count once per matching channel."""
    counts = lines.groupBy("site", "label_set", "minute").agg(
        F.expr("count(*) as lines"),
        F.expr("min(ts_ns) as first_ns"),
        F.expr("max(ts_ns) as last_ns"),
    )
    stack_args = ", ".join(
        f"{priority}, '{match_type}', label_set.{label}"
        for priority, (label, match_type) in SELECTORS.items()
    )
    candidates = materialize(counts).selectExpr(
        "*", f"stack({len(SELECTORS)}, {stack_args}) as (selector, test, text)"
    )
    substring_candidates = candidates.filter("test = 'contains' and text is not null")
    substring_matches = _match_service_substrings(
        substring_candidates.select("site", "text").distinct(),
        services,
        service_lengths,
    )
    direct_matches = candidates.selectExpr(
        "*",
        "case when test = 'equals' then text when test = 'any' and text <> '' then '' end as service",
    )
    matches = direct_matches.filter("service is not null").unionByName(
        substring_candidates.join(substring_matches.hint("merge"), ["site", "text"])
    )
    return matches.selectExpr("* except (test, text)", "test = 'any' as for_all")


def _plan_minute_reads(
    asks: DataFrame,
    keys: Sequence[str],
    channel_minutes: DataFrame,
    minutes: int,
    limit: int,
) -> DataFrame:
    """Return one row per alert and minute to read, using the first channel with a line in the alert's lookback."""
    totals = channel_minutes.groupBy(*_AUDIENCE_KEYS, "selector", "minute").agg(
        F.sum("lines").alias("lines"),
        F.min("first_ns").alias("first_ns"),
        F.max("last_ns").alias("last_ns"),
    )
    last_minute = floor_div("as_of", MINUTE * NANOS_PER_SECOND)
    in_lookback = (
        asks.selectExpr(
            "* except (service)",
            "stack(2, false, service, true, '') as (for_all, service)",
        )
        .withColumn("minute", F.explode(F.sequence(last_minute - minutes, last_minute)))
        .join(totals.hint("merge"), [*_AUDIENCE_KEYS, "minute"])
        .filter("first_ns <= as_of and last_ns >= since")
    )
    newest_first = Window.partitionBy(*keys).orderBy("selector", F.desc("minute"))
    # The alert's own minute may only partly precede the alert, in which case its lines are not counted.
    guaranteed_lines = F.sum(F.expr("if(last_ns <= as_of, lines, 0)"))
    ranked = in_lookback.withColumns(
        {
            "chosen": F.first("selector").over(
                newest_first.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "newer_lines": guaranteed_lines.over(
                newest_first.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "wanted": F.expr(f"if(for_all, {max(limit // 2, 1)}, {limit})"),
        }
    )
    required_minutes = ranked.filter(
        "selector = chosen and nvl(newer_lines, 0) < wanted"
    )
    return required_minutes.selectExpr(
        *keys,
        *_CHANNEL_KEYS,
        "minute",
        "lines",
        "as_of",
        "since",
        "wanted",
        "newer_lines is null as is_newest",
    )


def _join_requested_minutes(
    lines: DataFrame, wanted: DataFrame, num_salts: int
) -> DataFrame:
    """Join lines to the requested minutes in ``wanted``, salting each minute into ``num_salts`` buckets."""
    salted = lines.withColumn(
        "part",
        (
            F.pmod(F.hash("ts_ns", "message"), F.lit(num_salts))
            if num_salts > 1
            else F.lit(0)
        ),
    )
    replicated = wanted.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    strategy = (
        "broadcast"
        if wanted.count() * num_salts <= _MAX_BROADCAST_MINUTES
        else "shuffle_hash"
    )
    return salted.join(
        replicated.hint(strategy), ["site", "label_set", "minute", "part"]
    )


def get_context_lines(
    alerts: DataFrame,
    keys: Sequence[str],
    raw_logs: DataFrame,
    minutes: int = LOOKBACK_MINUTES,
    limit: int = MAX_CONTEXT_LINES,
) -> DataFrame:
    """Return the latest lines for alerts with ``site``, ``service`` and ``ts``. Both lookback bounds are inclusive.

    The result has the alerts' ``keys``, ``place`` (1 is newest), ``selector``, ``ts_ns`` and the unchanged ``message``.
    """
    requests = alerts.select(
        F.struct(*keys).alias("alert"), "site", "service", to_nanos("ts").alias("as_of")
    )
    requests = materialize(
        requests.filter("as_of is not null").withColumn(
            "since", F.col("as_of") - minutes * MINUTE * NANOS_PER_SECOND
        )
    )
    summary_exprs = (
        "min(since)",
        "max(as_of)",
        "collect_set(length(service))",
        "approx_count_distinct(site)",
    )
    since, until, service_lengths, num_sites = requests.selectExpr(
        *summary_exprs
    ).first()
    if num_sites <= _MAX_BROADCAST_SITES:
        # Filter each site by its own time range, so one old alert doesn't pull in old lines from every site.
        site_ranges = (
            requests.groupBy("site")
            .agg(F.min("since"), F.max("as_of"))
            .toDF("_site", "_since", "_until")
        )
        join_condition = F.expr("site = _site and ts_ns between _since and _until")
        raw_logs = raw_logs.join(F.broadcast(site_ranges), join_condition, "semi")
    in_range = (
        raw_logs.limit(0)
        if since is None
        else filter_lines(raw_logs, since_ns=since, until_ns=until + 1)
    )
    lines = in_range.select(
        "site",
        F.struct(
            *(F.col("labels")[label].alias(label) for label in _SELECTOR_LABELS)
        ).alias("label_set"),
        floor_div("ts_ns", MINUTE * NANOS_PER_SECOND).alias("minute"),
        "ts_ns",
        "message",
    )
    channel_minutes = _channel_minutes(
        lines, requests.select("site", "service").distinct(), service_lengths
    )
    read_plan = materialize(
        _plan_minute_reads(requests, ["alert"], channel_minutes, minutes, limit)
    )

    planned_minutes = read_plan.select(*_CHANNEL_KEYS, "minute").distinct()
    required_minutes = channel_minutes.join(
        planned_minutes.hint("shuffle_hash"), planned_minutes.columns, "semi"
    )
    to_fetch = materialize(
        required_minutes.select(*_CHANNEL_KEYS, "label_set", "minute")
    )
    num_salts = math.ceil(
        read_plan.selectExpr("nvl(max(lines), 1)").first()[0]
        / get_max_group_rows(read_plan)
    )
    fetched = _join_requested_minutes(lines, to_fetch, num_salts).select(
        *_CHANNEL_KEYS, "ts_ns", "message"
    )
    if is_skewed := num_salts > 1:
        # Time bands cannot split lines that share a timestamp, but only the first `limit` of them can be selected.
        fetched = top_n_per_group(
            fetched, [*_CHANNEL_KEYS, "ts_ns"], ["message"], limit
        ).drop("place")
    probes = read_plan.filter("is_newest").drop("minute", "lines", "is_newest")
    matched = as_of_join_latest(
        probes,
        fetched,
        _CHANNEL_KEYS,
        "ts_ns",
        _SKEWED_BAND_NANOS if is_skewed else _BAND_NANOS,
        ties=["message"],
    )
    return matched.filter("ts_ns >= since").select(
        "alert.*", "place", "selector", "ts_ns", "message"
    )


def select_relevant_logs(
    context: DataFrame, keys: Sequence[str], keywords: Sequence[str] = ERROR_KEYWORDS
) -> DataFrame:
    """Collect ``logs`` for each alert with context: its latest keyword matches, or a few latest lines if none match."""
    predicates = [
        f"contains(lower(message), {sql_literal(keyword.lower())})"
        for keyword in keywords
    ]
    flagged = context.selectExpr(
        "*", f"{' or '.join(predicates) or 'false'} as is_relevant"
    )
    per_alert = flagged.groupBy(*keys).agg(
        F.expr(
            "sort_array(collect_list((place, ts_ns, message, is_relevant))) as lines"
        )
    )
    return per_alert.selectExpr(
        *keys,
        f"""if(array_contains(lines.is_relevant, true),
               slice(filter(lines, line -> line.is_relevant), 1, {MAX_RELEVANT_LINES}),
               slice(lines, 1, {MAX_FALLBACK_LINES})) as logs""",
    )


def explode_relevant_logs(relevant_logs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode ``select_relevant_logs`` output into one row per line, renumbered and flagged if shown in the email."""
    return relevant_logs.selectExpr(
        *keys, "size(logs) as kept", "posexplode(logs) as (index, line)"
    ).selectExpr(
        *keys,
        "index + 1 as place",
        "line.ts_ns",
        "line.message",
        "line.is_relevant",
        f"index >= kept - {MAX_MAIL_LINES} as in_mail",
    )


def with_logs(
    alerts: DataFrame,
    keys: Sequence[str],
    raw_logs: DataFrame,
    keywords: Sequence[str] = ERROR_KEYWORDS,
) -> DataFrame:
    """Add each alert's relevant messages as ``logs`` (newest first, possibly empty), along with ``log_count``."""
    relevant_logs = select_relevant_logs(
        get_context_lines(alerts, keys, raw_logs), keys, keywords
    )
    joined = alerts.join(
        relevant_logs.selectExpr(*keys, "logs.message as logs").hint("merge"),
        list(keys),
        "left",
    )
    return joined.withColumn("logs", F.expr("coalesce(logs, array())")).withColumn(
        "log_count", F.size("logs")
    )
