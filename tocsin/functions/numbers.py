"""Helpers for floating-point metric values, including NaN and infinities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this are floating-point noise and never affect whether an alert fires.
TOLERANCE = 1e-9

_NUMBER_REGEX = r"(?i)\A\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|inf|infinity)\s*\z"


def is_finite(value: str) -> Column:
    """Return false for NaN and infinities, null for null. Spark sorts NaN above infinity, so one check is enough."""
    return F.expr(f"abs({value}) < double('inf')")


def parse_number(text: Column) -> Column:
    """Parse a decimal or infinity string as a double; return null for anything else, including 'NaN'."""
    return F.when(text.rlike(_NUMBER_REGEX), text.try_cast("double"))


def snap_to_zero(value: Column) -> Column:
    """Replace values within ``TOLERANCE`` of zero with exactly zero."""
    return F.when(F.abs(value) < TOLERANCE, 0.0).otherwise(value)
