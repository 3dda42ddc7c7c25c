"""Helpers for string cleaning, lookup and formatting."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def sql_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would remove only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def or_default(text: Column | str, default: str = UNKNOWN) -> Column:
    """Replace nulls with ``default``. Empty strings are preserved."""
    return F.coalesce(text, F.lit(default))


def truncate_text(text: Column | str, length: int) -> Column:
    """Truncate a string to ``length`` code points for display."""
    return F.substring(text, 1, length)


def ascii_bar(count: Column | str, max_width: int) -> Column:
    """Render a bar of ``count`` '#' characters, capped at ``max_width``."""
    return F.repeat(F.lit("#"), F.least(count, F.lit(max_width)).cast("int"))


def format_fixed(number: Column | str, decimals: int) -> Column:
    """Format a number to ``decimals`` decimal places, rounding like C's ``%.nf``."""
    return F.replace(F.format_number(number, decimals), F.lit(","))


def short_hash(text: Column | str) -> Column:
    """Return an eight-digit hex hash for display. It is too short to be a unique key across a fleet."""
    return F.substring(F.md5(text), 1, 8)


def lookup(
    key: Column | str, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up ``key`` in a small constant mapping, falling back to ``default``."""
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def escape_html(text: Column | str) -> Column:
    """Escape a string for use between HTML tags."""
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(char), F.lit(entity))
    return text


def render_template(
    template: str, fields: Mapping[str, Column | str] | None = None
) -> Column:
    """Fill each ``{name}`` placeholder from ``fields``, falling back to the column of that name."""
    fields, parts = fields or {}, list(Formatter().parse(template))
    format_str = "".join(
        text.replace("%", "%%") + ("%s" if name else "") for text, name, _, _ in parts
    )
    return F.format_string(
        format_str, *(fields.get(name, name) for _, name, _, _ in parts if name)
    )
