"""Helpers for formatting label sets as series identifiers and filtering rows by label."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_labels(labels_col: str) -> Column:
    """Format a label map as comma-separated 'name=value' pairs, sorted by name and omitting empty values."""
    format_pair_sql = (
        "entry -> if(entry.value = '', null, concat(entry.key, '=', entry.value))"
    )
    return F.expr(
        f"concat_ws(',', transform(sort_array(map_entries({labels_col})), {format_pair_sql}))"
    )


class LabelMatcher(NamedTuple):
    """A predicate on one label. ``test`` is '=' or '!=' for a string comparison, '=~' or '!~' for a regex match."""

    label: str
    test: str
    operand: str

    def holds_for(self, value: Column) -> Column:
        """Evaluate the predicate. A missing label is treated as '', and a regex must match the entire value."""
        value = F.coalesce(value, F.lit(""))
        if self.test in ("=", "!="):
            is_match = value == self.operand
        elif self.test in ("=~", "!~"):
            is_match = value.rlike(rf"(?d)\A(?:{self.operand})\z")
        else:
            raise ValueError(f"unknown label test {self.test!r}; use =, !=, =~ or !~")
        return ~is_match if self.test.startswith("!") else is_match
