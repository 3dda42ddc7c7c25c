"""Raw metric series: cleaning, resampling, and the rates and quantiles used by the checks.

Samples are pre-aggregated per series and minute. Sliding windows operate on those aggregates, so they process
one row per series and minute regardless of the sampling frequency.

Samples take only a few bytes each on disk, and map-side aggregation barely reduces them. They are therefore
repartitioned based on row count before aggregation; otherwise a single task would hold millions of groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import MICROS_PER_SECOND, MINUTE, ceil_time
from tocsin.functions.labels import format_labels
from tocsin.functions.numbers import TOLERANCE, is_finite
from tocsin.operators.skew import choose_partition_count

# Length of the rate window, and the age at which a sample becomes stale.
RATE_MINUTES = 5
STALE_MINUTES = 5


def select_finite_samples(scraped: DataFrame, labels: Sequence[str] = ()) -> DataFrame:
    """Select scraped rows with finite values, adding a ``series`` identifier and the given labels as columns.

    Throughout this module, the series key consists of all columns except ``ts``, ``value`` and ``copies``.
    """
    return scraped.filter(is_finite("value")).select(
        "site",
        "metric",
        format_labels("labels").alias("series"),
        *(
            F.coalesce(F.col("labels")[label], F.lit("")).alias(label)
            for label in labels
        ),
        "ts",
        "value",
    )


def _get_series_keys(samples: DataFrame) -> list[str]:
    return [
        column for column in samples.columns if column not in ("ts", "value", "copies")
    ]


def deduplicate_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate by series and timestamp, keeping the maximum value and recording the row count in ``copies``."""
    return samples.groupBy(*_get_series_keys(samples), "ts").agg(
        F.max("value").alias("value"), F.count("*").alias("copies")
    )


def get_latest_samples(samples: DataFrame) -> DataFrame:
    """Return the latest sample and the deduplicated sample count for each series."""
    by_series = deduplicate_samples(samples).groupBy(*_get_series_keys(samples))
    return by_series.agg(
        F.max("ts").alias("ts"),
        F.max_by("value", "ts").alias("value"),
        F.count("*").alias("samples"),
    )


def _with_minute(samples: DataFrame) -> DataFrame:
    """Add ``minute``, the sample timestamp rounded up to whole minutes since the epoch."""
    return samples.withColumn(
        "minute", (F.unix_seconds(ceil_time("ts", MINUTE)) / MINUTE).cast("long")
    )


def resample(samples: DataFrame, stale_minutes: int = STALE_MINUTES) -> DataFrame:
    """Resample each series to whole minutes (``step_ts``), forward-filling the latest sample until it is stale."""
    series_keys = _get_series_keys(samples)
    num_partitions = choose_partition_count(samples)
    repartitioned = _with_minute(samples).repartition(
        num_partitions, *series_keys, "minute"
    )
    latest_per_minute = repartitioned.groupBy(*series_keys, "minute").agg(
        F.max(F.struct("ts", "value")).alias("sample")
    )
    next_minute = F.lead("minute").over(
        Window.partitionBy(*series_keys).orderBy("minute")
    )
    valid_until = F.least(next_minute, F.col("minute") + stale_minutes)
    intervals = latest_per_minute.repartition(num_partitions, *series_keys).withColumn(
        "until", valid_until
    )
    filled = intervals.withColumn(
        "step", F.expr("explode(sequence(minute, until - 1))")
    )
    return filled.selectExpr(
        *series_keys,
        f"timestamp_seconds(step * {MINUTE}) as step_ts",
        "sample.ts as sample_ts",
        "sample.value",
    )


def compute_counter_windows(
    samples: DataFrame, minutes: int = RATE_MINUTES
) -> DataFrame:
    """Compute counter ``increase`` and per-second ``rate`` over windows ``(end - minutes, end]`` sliding by one minute.

    A drop in value is treated as a counter reset to zero. A window needs at least two samples, and values are not
    extrapolated to its boundaries. Deltas are summed directly rather than derived from a running total, so a
    constant counter gives exactly zero.
    """
    series_keys = _get_series_keys(samples)
    num_partitions = choose_partition_count(samples)

    def build_delta_sql(previous: str, current: str) -> str:
        return f"if({current} < {previous}, {current}, {current} - {previous})"

    minute_window = Window.partitionBy(*series_keys, "minute").orderBy("ts")
    minute_stats = (
        deduplicate_samples(
            _with_minute(samples).repartition(num_partitions, *series_keys, "minute")
        )
        .withColumn("earlier", F.lag("value").over(minute_window))
        .groupBy(*series_keys, "minute")
        .agg(
            F.expr("count(*) as samples"),
            F.expr("unix_micros(min(ts)) as first_time"),
            F.expr("unix_micros(max(ts)) as last_time"),
            F.expr("min_by(value, ts) as first_value"),
            F.expr("max_by(value, ts) as last_value"),
            F.expr(
                f"coalesce(sum({build_delta_sql('earlier', 'value')}), 0) as inner_steps"
            ),
        )
    )
    series_window = Window.partitionBy(*series_keys).orderBy("minute")
    lagged = minute_stats.repartition(num_partitions, *series_keys).withColumns(
        {
            "earlier_minute": F.lag("minute").over(series_window),
            "earlier": F.lag("last_value").over(series_window),
        }
    )
    # A delta across a minute boundary counts only in windows that also contain the previous sample.
    boundary_delta = f"if(earlier_minute > end_minute - {minutes}, {build_delta_sql('earlier', 'first_value')}, 0)"
    windows = (
        lagged.withColumn(
            "end_minute", F.expr(f"explode(sequence(minute, minute + {minutes - 1}))")
        )
        .groupBy(*series_keys, "end_minute")
        .agg(
            F.expr("sum(samples) as samples"),
            F.expr(f"sum(inner_steps + {boundary_delta}) as increase"),
            F.expr(
                f"(max(last_time) - min(first_time)) / {MICROS_PER_SECOND} as seconds"
            ),
        )
    )
    return windows.filter("samples >= 2").selectExpr(
        *series_keys,
        f"timestamp_seconds(end_minute * {MINUTE}) as window_end",
        "int(samples) as samples",
        "increase",
        "try_divide(increase, seconds) as rate",
    )


def histogram_quantile(
    buckets: DataFrame, keys: Sequence[str], quantile: float
) -> DataFrame:
    """Compute ``total_rate`` and ``quantile`` per group from cumulative buckets with an upper ``bound`` and a ``rate``.

    Scraped buckets can be non-monotonic, so each rate is replaced with the running maximum. The quantile is
    interpolated within its bucket; if it falls in the +Inf bucket, the largest finite bound is returned.
    """
    bucket_rates = (
        buckets.repartition(*keys)
        .groupBy(*keys, "bound")
        .agg(F.sum("rate").alias("rate"))
    )
    bound_window = Window.partitionBy(*keys).orderBy("bound")
    full_window = bound_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    monotonic_buckets = bucket_rates.select(
        *keys,
        "bound",
        F.lag("bound").over(bound_window).alias("lower_bound"),
        F.max("rate")
        .over(bound_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("reached"),
        F.max("rate")
        .over(bound_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("below"),
        F.when(
            F.max("bound").over(full_window) == float("inf"),
            F.max("rate").over(full_window),
        ).alias("total_rate"),
    ).withColumn("target", F.col("total_rate") * quantile)
    bucket_fraction = "try_divide(target - nvl(below, 0), reached - nvl(below, 0))"
    interpolated = (
        f"nvl(lower_bound, 0) + (bound - nvl(lower_bound, 0)) * {bucket_fraction}"
    )
    quantile_estimate = f"if(bound = double('inf'), lower_bound, {interpolated})"
    reaches_target = f"total_rate > 0 and reached >= target - {TOLERANCE}"
    return monotonic_buckets.groupBy(*keys).agg(
        F.max("total_rate").alias("total_rate"),
        F.expr(
            f"min_by({quantile_estimate}, bound) filter (where {reaches_target}) as quantile"
        ),
    )
