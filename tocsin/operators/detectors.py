"""Anomaly detectors for check readings: static threshold, rolling z-score and isolation score."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.numbers import TOLERANCE, is_finite, snap_to_zero
from tocsin.operators.isolation import CONTAMINATION, score_windows
from tocsin.operators.ordering import with_row_numbers, top_n_per_group
from tocsin.operators.skew import (
    SkewSplit,
    Transform,
    get_max_group_rows,
    split_skewed_groups,
)

CHECK_KEYS = ["site", "metric_id"]
READING_COLUMNS = [*CHECK_KEYS, "ts", "value"]

# Output columns of the z-score and alert reports.
ZSCORE_REPORT_COLUMNS = [
    *READING_COLUMNS,
    "history_size",
    "z",
    "zscore_flag as is_outlier",
]
ALERT_REPORT_COLUMNS = [
    *READING_COLUMNS,
    "service",
    "threshold",
    "severity",
    "detected_by",
]

# Each reading is scored in a rolling window of 60 per check: the reading itself and a history of up to 59 before it.
WINDOW_SIZE = 60
HISTORY_SIZE = WINDOW_SIZE - 1

# Minimum history for each detector, and the outlier threshold in standard deviations.
ZSCORE_MIN_HISTORY = 10
ISOLATION_MIN_HISTORY = 15
ZSCORE_THRESHOLD = 3.0

# Maps each detector's flag column to its name in ``detected_by``, in output order.
DETECTOR_NAMES = {"static_flag": "static", "ml_flag": "ml", "zscore_flag": "zscore"}


def clean_readings(polls: DataFrame) -> DataFrame:
    """Drop non-finite values and deduplicate by check and timestamp, keeping the maximum value."""
    return (
        polls.where(is_finite("value"))
        .groupBy(*CHECK_KEYS, "ts")
        .agg(F.max("value").alias("value"))
    )


def join_check_catalogue(readings: DataFrame, checks: DataFrame) -> DataFrame:
    """Enrich readings with catalogue metadata, dropping those whose check is not in the catalogue."""
    catalogue = checks.selectExpr(
        "metric_id", "threshold", "severity", "service", "description as metric_desc"
    )
    return readings.join(catalogue, "metric_id").select(
        *readings.columns, *catalogue.columns[1:]
    )


def get_latest_window(readings: DataFrame) -> DataFrame:
    """Return each check's latest window with its ``standardized`` values, numbered oldest first in ``place``."""
    latest = top_n_per_group(readings, CHECK_KEYS, [F.desc("ts")], WINDOW_SIZE)
    check_window = Window.partitionBy(*CHECK_KEYS)
    standardized = F.try_divide(
        F.col("value") - F.avg("value").over(check_window),
        F.stddev_pop("value").over(check_window),
    )
    return latest.select(
        *CHECK_KEYS,
        (F.max("place").over(check_window) + 1 - F.col("place")).alias("place"),
        "ts",
        "value",
        snap_to_zero(F.coalesce(standardized, F.lit(0.0))).alias("standardized"),
    )


def _summarize_history(readings: DataFrame, *keys: str) -> DataFrame:
    history_window = (
        Window.partitionBy(*CHECK_KEYS, *keys)
        .orderBy("ts")
        .rowsBetween(-HISTORY_SIZE, -1)
    )
    return readings.withColumns(
        {
            "history_size": F.count("*").over(history_window).cast("int"),
            "history_mean": F.avg("value").over(history_window),
            "history_spread": F.stddev_pop("value").over(history_window),
            "window_values": F.collect_list("value").over(
                history_window.rowsBetween(-HISTORY_SIZE, Window.currentRow)
            ),
        }
    )


def _summarize_history_by_slice(readings: DataFrame) -> DataFrame:
    """Compute history statistics for skewed checks by splitting them into slices of consecutive readings.

    Each slice overlaps the preceding readings so that its first rows have their full history.
    """
    slice_size = get_max_group_rows(readings)
    numbered = with_row_numbers(readings, CHECK_KEYS, F.unix_seconds("ts"), ["ts"])
    slice_ids = F.expr(
        f"explode(sequence(place div {slice_size}, (place + {HISTORY_SIZE}) div {slice_size}))"
    )
    return _summarize_history(numbered.withColumn("slice", slice_ids), "slice").where(
        f"slice = place div {slice_size}"
    )


def compute_isolation_scores(
    values: np.ndarray, ends: np.ndarray, sizes: np.ndarray, contamination: float
) -> np.ndarray:
    """Return the scores and cutoffs of the windows ``values[end - size : end]`` as two rows; NaN if history is too short."""
    result = np.full((2, len(ends)), np.nan)
    for size in np.unique(sizes[sizes > ISOLATION_MIN_HISTORY]):
        mask = sizes == size
        result[:, mask] = score_windows(
            values[ends[mask, None] + np.arange(-size, 0)], contamination
        )
    return result


def _isolation_score_column(window_col: str, contamination: float) -> Column:
    @F.arrow_udf("score double, cutoff double")
    def isolation(windows: pa.Array) -> pa.Array:
        offsets = windows.offsets.to_numpy()
        result = compute_isolation_scores(
            windows.values.to_numpy(), offsets[1:], np.diff(offsets), contamination
        )
        return pa.StructArray.from_arrays(
            [pa.array(row, from_pandas=True) for row in result], ["score", "cutoff"]
        )

    return isolation(window_col)


def _score_checks(
    polls: DataFrame, contamination: float, only: Transform | None = None
) -> SkewSplit:
    zscore = snap_to_zero(
        F.expr("nanvl(try_divide(value - history_mean, history_spread), null)")
    )
    score_columns = {
        "z": F.when(F.col("history_size") >= ZSCORE_MIN_HISTORY, zscore),
        "isolation": _isolation_score_column("window_values", contamination),
    }

    def add_scores(summarized: DataFrame) -> DataFrame:
        return summarized.withColumns(score_columns).selectExpr(
            *READING_COLUMNS,
            "history_size",
            "z",
            f"coalesce(abs(z) > {ZSCORE_THRESHOLD + TOLERANCE}d, false) as zscore_flag",
            "isolation.*",
            "coalesce(isolation.score > isolation.cutoff, false) as ml_flag",
        )

    check_groups = split_skewed_groups(polls.select(READING_COLUMNS), CHECK_KEYS).map(
        clean_readings
    )
    summarized = check_groups.map(_summarize_history, _summarize_history_by_slice)
    return (summarized.map(only) if only else summarized).map(add_scores)


def score_readings(polls: DataFrame, contamination: float = CONTAMINATION) -> DataFrame:
    """Clean polls and score each reading against its history. Spark prunes detectors whose columns are unused.

    Adds ``history_size``; ``z`` and ``zscore_flag``; and the isolation ``score``, the ``cutoff`` exceeded by a
    ``contamination`` fraction of its window, and ``ml_flag``. By construction, the isolation detector flags about
    the same fraction of perfectly normal readings. No row depends on a later reading.
    """
    return _score_checks(polls, contamination).union()


def with_detected_by(flagged: DataFrame) -> DataFrame:
    """Add ``detected_by``, which lists the detectors that flagged each row."""
    names = (F.when(F.col(flag), name) for flag, name in DETECTOR_NAMES.items())
    return flagged.withColumn("detected_by", F.concat_ws("+", *names))


def flag_readings(
    polls: DataFrame,
    checks: DataFrame,
    isolation: bool = True,
    contamination: float = CONTAMINATION,
    only: Transform | None = None,
) -> SkewSplit:
    """Return the readings of catalogued checks flagged by any detector, keeping the skew split for the cooldown step.

    ``only`` filters the readings to score; the rest are used only as history.
    """

    def filter_flagged(scored: DataFrame) -> DataFrame:
        flags = scored.selectExpr(
            *READING_COLUMNS,
            "ml_flag" if isolation else "false as ml_flag",
            "zscore_flag",
        )
        flagged = join_check_catalogue(flags, checks).withColumn(
            "static_flag", F.expr("value > threshold")
        )
        return with_detected_by(flagged.where(" or ".join(DETECTOR_NAMES)))

    return _score_checks(
        polls.join(checks, "metric_id", "semi"), contamination, only
    ).map(filter_flagged)
