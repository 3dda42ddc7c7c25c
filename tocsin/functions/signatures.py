"""Signatures: log messages with their variable parts masked, as tokens joined by single spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.patterns import Pattern, build_prefilter_sql, unicode_regex
from tocsin.functions.text import sql_literal

# Template placeholder that matches any token.
WILDCARD = "<*>"

# Minimum fraction of matching positions for two token lists to share a template.
SIMILARITY_THRESHOLD = 0.4

# Patterns for the variable parts of a message, keyed by placeholder and applied in order.
MASKS = {
    "<IP>": Pattern(r"\d{1,3}(?:\.\d{1,3}){3}(:\d+)?", (".",)),
    "<HEX>": Pattern(r"0x[0-9a-fA-F]+", ("0x",)),
    "<NUM>": Pattern(r"\b\d+\b"),
    "<STR>": Pattern(r"""["'`].*?["'`]""", ('"', "'", "`")),
}

# Any whitespace other than a single plain space.
_IRREGULAR_WHITESPACE = Pattern(r"\s(?:\s+|(?<! ))")

# Blocking key: token lists are compared only if they match on these columns.
SHAPE_COLUMNS = ["token_count", "first_token"]


def with_signature(lines: DataFrame) -> DataFrame:
    """Add the ``signature`` of the already stripped ``message``; it is empty only if the message is empty."""
    lines = lines.selectExpr("*", "message as signature")
    for placeholder, pattern in (*MASKS.items(), (" ", _IRREGULAR_WHITESPACE)):
        mask_sql = f"regexp_replace(signature, {sql_literal(unicode_regex(pattern.regex))}, '{placeholder}')"
        lines = lines.withColumn(
            "signature",
            F.expr(
                f"if({build_prefilter_sql('signature', pattern.hints)}, {mask_sql}, signature)"
            ),
        )
    return lines


def get_shape_columns(tokens_col: str) -> dict[str, Column]:
    """Return the ``SHAPE_COLUMNS`` expressions for a signature or template column."""
    return {
        "token_count": F.expr(
            f"octet_length({tokens_col}) - octet_length(replace({tokens_col}, ' ')) + 1"
        ),
        "first_token": F.substring_index(tokens_col, " ", 1),
    }
