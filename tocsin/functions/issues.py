"""Log line classification: issue flags, severity, and patterns for endpoints and exception types."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.evaluation import with_pushdown_barrier
from tocsin.functions.patterns import (
    Pattern,
    build_prefilter_sql,
    is_valid_regex,
    unicode_regex,
)
from tocsin.functions.text import sql_literal

Patterns = Mapping[str, Pattern | str]

# Default issue patterns, keyed by flag column name.
ISSUE_PATTERNS: Patterns = {
    "is_exception": Pattern(r"exception|traceback", ("exception", "traceback")),
    "is_error": Pattern(r"\berror\b", ("error",)),
    "is_critical": Pattern(r"critical|fatal|panic", ("critical", "fatal", "panic")),
    "is_warning": Pattern(r"\bwarn(ing)?\b", ("warn",)),
    "is_connection_fail": Pattern(
        r"(connection|connect).{0,30}(failed|refused|timeout|timed out|no route)",
        ("connect",),
    ),
    "is_no_route": Pattern(
        r"no route to host|network is unreachable", ("no route", "unreachable")
    ),
    "is_timeout": Pattern(r"timeout|timed out|deadline exceeded", ("time", "deadline")),
    "is_oom": Pattern(
        r"out of memory|OOMKilled|MemoryError|cannot allocate",
        ("memory", "oomkilled", "allocate"),
    ),
    "is_segfault": Pattern(
        r"segmentation fault|segfault|signal 11", ("fault", "signal 11")
    ),
    "is_permission": Pattern(
        r"permission denied|access denied|EACCES", ("denied", "eacces")
    ),
    "is_disk": Pattern(
        r"no space left|disk full|I/O error|input/output error",
        ("no space", "disk full", " error"),
    ),
    "is_http_error": Pattern(
        r"HTTP [45]\d{2}|status.?code.?[45]\d{2}", ("http ", "status")
    ),
    "is_restart": Pattern(
        r"restarting|container.*restart|restart.*container", ("restart",)
    ),
    "is_stacktrace": Pattern(r'File ".*\.py", line \d+', ('.py", line ',)),
    "is_tcp_error": Pattern(r"\[tcp @|tcp://.*(failed|error|refused)", ("tcp",)),
}

# Keywords that set the basic report's single, coarse flag.
LEVEL_WORDS = (
    "error",
    "fail",
    "critical",
    "panic",
    "exception",
    "traceback",
    "fatal",
    "warning",
)
LEVEL_PATTERNS: Patterns = {"level_score": Pattern("|".join(LEVEL_WORDS), LEVEL_WORDS)}

# Severity levels from lowest (score 1) to highest (score 5), each with the flags that trigger it.
SEVERITY_FLAGS = {
    "INFO": (),
    "WARNING": (
        "is_timeout",
        "is_http_error",
        "is_stacktrace",
        "is_tcp_error",
        "is_warning",
    ),
    "ERROR": ("is_error", "is_connection_fail", "is_no_route"),
    "EXCEPTION": ("is_exception", "is_oom", "is_segfault"),
    "CRITICAL": ("is_critical",),
}
SEVERITY_SCORES = {
    severity: score for score, severity in enumerate(SEVERITY_FLAGS, start=1)
}

# Regexes for IPv4:port endpoints and exception class names.
ENDPOINT_REGEX = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}:\d+"
EXCEPTION_TYPE_REGEX = r"[A-Z][a-zA-Z]+Error|[A-Z][a-zA-Z]+Exception"


def apply_pattern_overrides(spark: SparkSession, overrides: Patterns) -> Patterns:
    """Merge ``overrides`` into the default patterns. Raise a ``ValueError`` naming the first invalid override."""
    for name, pattern in overrides.items():
        if not re.fullmatch("is_[a-z0-9_]+", name) or name == "is_anomaly":
            raise ValueError(
                f"pattern {name!r} needs a lower-case name that starts with is_, other than is_anomaly"
            )
        if not is_valid_regex(
            spark, pattern.regex if isinstance(pattern, Pattern) else pattern
        ):
            raise ValueError(
                f"pattern {name!r} is not a valid regular expression: {pattern!r}"
            )
    return {**ISSUE_PATTERNS, **overrides}


def with_flags(lines: DataFrame, patterns: Patterns = ISSUE_PATTERNS) -> DataFrame:
    """Add one 0/1 column per pattern, indicating a case-insensitive match in ``message``."""
    # Lowercasing, removing the combining dot left by 'İ' and then uppercasing folds every character that a
    # case-insensitive regex treats as an ASCII letter to that letter.
    lines = with_pushdown_barrier(
        lines, "_folded", F.upper(F.replace(F.lower("message"), F.lit("\u0307")))
    )

    def build_flag(pattern: Pattern | str) -> Column:
        regex, hints = Pattern(pattern) if isinstance(pattern, str) else pattern
        # Use IF so the prefilter runs first; the optimizer is free to reorder the operands of AND.
        candidate_sql = f"if({build_prefilter_sql('_folded', map(str.upper, hints))}, message, null)"
        return F.expr(
            f"nvl(int({candidate_sql} rlike {sql_literal(unicode_regex(regex, ignore_case=True))}), 0)"
        )

    return lines.withColumns(
        {name: build_flag(pattern) for name, pattern in patterns.items()}
    ).drop("_folded")


def with_severity(flagged: DataFrame) -> DataFrame:
    """Add ``severity`` and ``severity_score`` for the highest level triggered by the line's flags."""
    when_clauses = " ".join(
        f"when {' + '.join(flags)} > 0 then {SEVERITY_SCORES[severity]}"
        for severity, flags in reversed(SEVERITY_FLAGS.items())
        if flags
    )
    scored = flagged.withColumn(
        "severity_score", F.expr(f"case {when_clauses} else 1 end")
    )
    return scored.withColumn(
        "severity", F.element_at(F.lit(list(SEVERITY_SCORES)), F.col("severity_score"))
    )


def is_severe() -> Column:
    """Return whether the line's severity is ERROR or higher."""
    return F.col("severity_score") >= SEVERITY_SCORES["ERROR"]


def is_network_failure() -> Column:
    """Return whether the line reports a connection, routing or TCP failure."""
    return F.expr("is_connection_fail = 1 or is_no_route = 1 or is_tcp_error = 1")
