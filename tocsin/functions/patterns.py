"""Regular expression helpers for log messages."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.text import sql_literal


class Pattern(NamedTuple):
    """A regex with optional ``hints``: ASCII substrings, at least one of which must occur in every match.

    Hints are a prefilter and do not affect results. Lines containing none of them skip the regex, which is much
    slower than a substring check.
    """

    regex: str
    hints: tuple[str, ...] = ()


def build_prefilter_sql(column: str, hints: Iterable[str]) -> str:
    """Build a SQL predicate that is true if the column contains any hint, or if there are no hints."""
    return f"({' or '.join(f'contains({column}, {sql_literal(hint)})' for hint in hints) or 'true'})"


def unicode_regex(regex: str, ignore_case: bool = False) -> str:
    """Make word boundaries, digits and whitespace Unicode-aware, and make a dot match anything but a line feed."""
    return f"(?{'i' if ignore_case else ''}dU){regex}"


def is_valid_regex(spark: SparkSession, regex: object) -> bool:
    """Return whether ``regex`` is a valid Java regular expression, the dialect Spark uses."""
    try:
        return (
            isinstance(regex, str)
            and spark._jvm.java.util.regex.Pattern.compile(regex) is not None
        )
    except IllegalArgumentException:
        return False


def find_all(text: Column | str, regex: str) -> Column:
    """Return all non-overlapping matches, left to right."""
    return F.regexp_extract_all(text, F.lit(unicode_regex(regex)), 0)
