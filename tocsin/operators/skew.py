"""Skew handling that keeps a very large group from being processed by a single task.

Most hosts, series and reports are small, and the cheapest plan handles each in one task. A few may account for a
large share of all rows. Operators therefore compute group sizes first, and process skewed (heavy) groups with a
separate plan that splits them into slices and produces the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.scratch import materialize

MAX_GROUP_ROWS_CONFIG_KEY = "spark.tocsin.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 500_000

_MIN_ROWS_PER_TASK = 5_000
_USUAL_TASK_ROWS = 250_000

# Keep slices smaller than the row limit, because several of them may hash to the same partition.
_SLICES_PER_LIMIT = 5
_REPLICAS_PER_STEP = 1000

Transform = Callable[[DataFrame], DataFrame]


def get_max_group_rows(rows: DataFrame) -> int:
    """Return the session's limit on the number of rows from one group that a single task may process."""
    return int(
        rows.sparkSession.conf.get(
            MAX_GROUP_ROWS_CONFIG_KEY, str(DEFAULT_MAX_GROUP_ROWS)
        )
    )


@dataclass(frozen=True)
class SkewSplit:
    """A DataFrame split into non-skewed (``light``) and skewed (``heavy``) groups.

    ``light`` is partitioned by ``keys``, so per-group operations need no further shuffle.
    ``heavy`` is None when no group is skewed. Otherwise it has a ``slices`` column with the number of slices to
    split each group into.
    """

    keys: list[str]
    light: DataFrame
    heavy: DataFrame | None

    def map(self, light: Transform, heavy: Transform | None = None) -> SkewSplit:
        """Apply a transform to each side, using ``light`` for both if ``heavy`` is omitted."""
        return SkewSplit(
            self.keys,
            light(self.light),
            None if self.heavy is None else (heavy or light)(self.heavy),
        )

    def union(self) -> DataFrame:
        """Union both sides, keeping the columns of the light side."""
        return (
            self.light
            if self.heavy is None
            else self.light.unionByName(self.heavy.select(self.light.columns))
        )


def _partition_count_for_rows(rows: int, num_cores: int) -> int:
    """Return a partition count based on rows rather than shuffle bytes, since work on light groups is CPU-bound."""
    min_partitions = min(rows // _MIN_ROWS_PER_TASK + 1, num_cores)
    return max(min_partitions, rows // _USUAL_TASK_ROWS + 1)


def choose_partition_count(rows: DataFrame, sizes: DataFrame | None = None) -> int:
    """Choose a partition count that keeps the rows per task bounded as the input grows.

    Triggers a count of ``rows``, unless ``sizes`` provides a precomputed ``count`` per group.
    """
    row_count = (
        rows.count()
        if sizes is None
        else sizes.selectExpr("nvl(sum(count), 0)").first()[0]
    )
    return _partition_count_for_rows(
        row_count, rows.sparkSession.sparkContext.defaultParallelism
    )


def split_skewed_groups(
    rows: DataFrame,
    keys: Sequence[str],
    limit: int | None = None,
    sizes: DataFrame | None = None,
) -> SkewSplit:
    """Separate groups with more than ``limit`` rows from the rest.

    Triggers a count by ``keys``, which must be non-null, unless ``sizes`` provides a precomputed ``count`` per group.
    """
    keys = list(keys)
    limit = limit or get_max_group_rows(rows)
    sizes = rows.groupBy(*keys).count() if sizes is None else sizes
    max_size, light_count = sizes.selectExpr(
        "nvl(max(count), 0)", f"nvl(sum(if(count > {limit}, 0, count)), 0)"
    ).first()
    num_partitions = _partition_count_for_rows(
        light_count, rows.sparkSession.sparkContext.defaultParallelism
    )
    if max_size <= limit:
        return SkewSplit(keys, rows.repartition(num_partitions, *keys), None)
    slice_count_expr = f"int(ceil(count * {_SLICES_PER_LIMIT} / {limit})) as slices"
    heavy_keys = materialize(
        sizes.filter(f"count > {limit}").selectExpr(*keys, slice_count_expr)
    )
    light = rows.join(heavy_keys, keys, "anti").select(rows.columns)
    return SkewSplit(
        keys, light.repartition(num_partitions, *keys), rows.join(heavy_keys, keys)
    )


def salt_into_slices(heavy: DataFrame) -> DataFrame:
    """Salt skewed groups by assigning each row a ``slice``.

    The salt is random, so even duplicate rows are distributed evenly. The result is materialized before any
    downstream use, so a retried task sees the same assignment.
    """
    return materialize(heavy.withColumn("slice", F.expr("int(rand(0) * slices)")))


def count_across_slices(
    salted: DataFrame, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add a group size column for each grouping. ``slice`` is part of the join key to avoid hot keys."""
    result = salted
    for name, keys in groupings.items():
        slice_counts = salted.groupBy(*keys, "slice").count()
        totals = slice_counts.select(
            *keys, "slice", F.sum("count").over(Window.partitionBy(*keys)).alias(name)
        )
        result = result.join(totals, [*keys, "slice"])
    return result


def replicate_to_slices(rows: DataFrame) -> DataFrame:
    """Replicate a small set of rows to every ``slice`` of their group, in two steps so no task emits all replicas."""
    batches = rows.withColumn(
        "_lot", F.expr(f"explode(sequence(0, slices - 1, {_REPLICAS_PER_STEP}))")
    )
    repartitioned = batches.repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    slice_expr = (
        f"explode(sequence(_lot, least(_lot + {_REPLICAS_PER_STEP}, slices) - 1))"
    )
    return repartitioned.withColumn("slice", F.expr(slice_expr)).drop("_lot")
