"""Skew-resistant group aggregation and connected components that never send a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.scratch import materialize

# One salt per bit of a 64-bit mask. Spark's adaptive skew join splits any partitions that are still too large.
_NUM_SALTS = 64


class SaltedGroups:
    """Rows grouped by non-null ``keys`` and salted by a column that varies within each group."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], salt_col: str):
        self._keys = list(keys)
        self._salted = rows.withColumn(
            "salt", F.pmod(F.xxhash64(salt_col), F.lit(_NUM_SALTS)).cast("int")
        )

    def summarize(self, **aggregates: Column) -> DataFrame:
        """Return one row per group, using map-side aggregation. ``salts`` is a bitmask of the group's salts."""
        agg_exprs = [column.alias(name) for name, column in aggregates.items()]
        return self._salted.groupBy(*self._keys).agg(
            F.expr("bit_or(shiftleft(1L, salt)) as salts"), *agg_exprs
        )

    def join(self, summary: DataFrame, how: str = "inner") -> DataFrame:
        """Join rows to their group's summary, replicated for each salt in ``salts`` (all salts if it is absent)."""
        salts = F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1))
        if "salts" in summary.columns:
            salts = F.filter(salts, lambda salt: F.getbit("salts", salt) == 1)
        replicated = summary.withColumn("salt", F.explode(salts)).drop("salts")
        return self._salted.join(replicated, [*self._keys, "salt"], how).drop("salt")

    def with_summary(self, **aggregates: Column) -> DataFrame:
        """Add the given group aggregates to every row."""
        return self.join(self.summarize(**aggregates))

    def repeated(self, **aggregates: Column) -> DataFrame:
        """Return the rows with duplicate keys, adding the group size as ``members`` and the given aggregates."""
        return self.join(
            self.summarize(members=F.count("*"), **aggregates).filter("members > 1")
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node in its component, given edges ``(node, root)`` with ``root < node``.

    The minimum nodes themselves are omitted. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond", until the edges form a forest of stars.
    """
    edges = materialize(edges.distinct())
    while True:
        symmetric_edges = edges.selectExpr(
            "stack(2, node, root, root, node) as (node, other)"
        )
        degrees = symmetric_edges.groupBy("node").agg(
            F.expr("count_if(other < node) as down"), F.count("*").alias("total")
        )
        if degrees.filter("down > 0 and total > 1").isEmpty():
            return edges
        large_star = (
            SaltedGroups(symmetric_edges, ["node"], "other")
            .with_summary(lowest=F.min("other"))
            .filter("other > node")
        )
        large_star = materialize(
            large_star.selectExpr("other as node", "least(node, lowest) as root")
        )
        small_star = SaltedGroups(large_star, ["node"], "root").with_summary(
            lowest=F.min("root")
        )
        edges = materialize(
            small_star.selectExpr(
                "if(root = lowest, node, root) as node", "lowest as root"
            ).distinct()
        )
