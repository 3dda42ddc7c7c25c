"""Order-dependent operations within a group: top-N, row numbering, as-of joins and stateful scans."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tocsin.functions.clock import floor_div
from tocsin.functions.evaluation import with_pushdown_barrier
from tocsin.scratch import materialize

SortOrder = Sequence[Column | str]

# Top-N results up to this size per task and group are merged in a single task; larger ones use a two-stage merge.
_DIRECT_MERGE_LIMIT = 10
_MERGE_FAN_IN = 256


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit per task and group before the shuffle. With many tasks these partial results are still
    large, so for higher limits they are first merged in up to 256 salted buckets.
    """

    def rank_and_limit(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return df.withColumn("place", row_number).where(f"place <= {limit}")

    if limit > _DIRECT_MERGE_LIMIT:
        salted = df.withColumn(
            "_lot", F.expr(f"pmod(spark_partition_id(), {_MERGE_FAN_IN})")
        )
        df = rank_and_limit(salted, [*keys, "_lot"]).drop("_lot", "place")
    return rank_and_limit(df, keys)


def with_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order: SortOrder,
    counted: str = "true",
) -> DataFrame:
    """Add the 1-based row number ``place`` and the ``group_size``, without sorting a whole group in one task.

    ``band`` is a coarse, ascending sort key, such as a timestamp truncated to the second. Each band is sorted
    independently, and its offset is computed from the band sizes alone. Rows that fail the SQL predicate ``counted``
    do not increment the row number; they repeat that of the last counted row before them.
    """
    band_keys = [*keys, "_band"]
    band_window = Window.partitionBy(*band_keys).orderBy(*order)
    running_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    band_columns = {
        "place": F.sum(F.expr(f"int({counted})")).over(running_window),
        "_is_last": F.lead(F.lit(False), 1, True).over(band_window),
    }
    df = materialize(df.withColumn("_band", band).withColumns(band_columns))
    group_window = Window.partitionBy(*keys)
    band_sizes = df.where("_is_last").selectExpr(*band_keys, "place as size")
    band_offsets = band_sizes.select(
        *band_keys,
        (F.sum("size").over(group_window.orderBy("_band")) - F.col("size")).alias(
            "_start"
        ),
        F.sum("size").over(group_window).alias("group_size"),
    )
    joined = df.join(band_offsets.hint("shuffle_hash"), band_keys)
    return joined.withColumn("place", F.expr("_start + place")).drop(
        "_band", "_is_last", "_start"
    )


def as_of_join_latest(
    probes: DataFrame,
    records: DataFrame,
    keys: Sequence[str],
    time_column: str,
    band_width: int,
    ties: SortOrder = (),
) -> DataFrame:
    """Join each probe to the latest records of its group at or before its time, ranked from 1 in ``place``.

    ``probes`` must contain the ``keys``, the integer time ``as_of`` and the record count ``wanted`` (at least 1);
    other columns are passed through. Records and probes are numbered together, newest first, so each probe can derive
    the row numbers it needs and fetch them with an equi-join. The cost is linear in input plus output size,
    whereas a range join would pair every probe with every record in its range.
    """
    probe_columns = [column for column in probes.columns if column not in keys]
    probe_markers = probes.select(
        *keys,
        F.col("as_of").alias(time_column),
        F.struct(*probe_columns).alias("_probe"),
    )
    timeline = with_row_numbers(
        records.unionByName(probe_markers, allowMissingColumns=True),
        keys,
        band=-floor_div(time_column, band_width),
        order=[F.desc(time_column), F.isnull("_probe"), *ties],
        counted="_probe is null",
    ).withColumnRenamed("place", "_number")
    lookups = (
        timeline.where("_probe is not null")
        .select(*keys, "_number", "_probe.*")
        .withColumn("place", F.expr("explode(sequence(1, int(wanted)))"))
        .withColumn("_number", F.expr("_number + place"))
    )
    numbered_records = timeline.where("_probe is null").select(
        *records.columns, "_number"
    )
    return lookups.join(numbered_records.hint("merge"), [*keys, "_number"]).drop(
        "_number"
    )


def _to_python_list(column: pa.Array) -> list:
    return (
        column.to_pylist()
        if column.null_count
        else column.to_numpy(zero_copy_only=False).tolist()
    )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    input_columns: Sequence[str],
    output_ddl: str,
    step_factory: Callable[[], Callable[..., tuple]],
) -> DataFrame:
    """Add columns computed by a stateful, ordered scan of each group, for logic that no window frame can express.

    ``step_factory()`` is called once per group. The function it returns receives each row's ``input_columns`` in order
    and returns the columns declared in ``output_ddl``. Spark does the sorting, and only the input columns stream through
    Python, in Arrow batches. Memory therefore holds one narrow batch and one step's state, never a whole group.
    """
    output_schema = StructType.fromDDL(output_ddl)
    arrow_type = to_arrow_type(output_schema)

    def scan_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        step = None
        for is_first_flags, *columns in batches:
            results = []
            for is_first, values in zip(
                _to_python_list(is_first_flags), zip(*map(_to_python_list, columns))
            ):
                if is_first:
                    step = step_factory()
                results.append(step(*values))
            yield pa.array(results, arrow_type)

    # The window co-locates each group in one partition, shuffling only if needed. Sorting by a hash first
    # distinguishes most groups without comparing their string keys.
    partition_keys = ["_hash", *keys]
    is_first = (
        F.row_number().over(Window.partitionBy(*partition_keys).orderBy(*order)) == 1
    )
    flagged = df.withColumn("_hash", F.xxhash64(*keys)).withColumn(
        "_is_first", is_first
    )
    scan_result = F.arrow_udf(scan_batches, output_schema).asNondeterministic()(
        "_is_first", *input_columns
    )
    scanned = flagged.sortWithinPartitions(*partition_keys, *order).withColumn(
        "_added", scan_result
    )
    # Spark would push a downstream filter on the original columns below the scan; a generator blocks that pushdown.
    output_row = F.struct(
        *df.columns,
        *(F.col("_added")[name].alias(name) for name in output_schema.names),
    )
    return with_pushdown_barrier(scanned, "_row", output_row).select("_row.*")
