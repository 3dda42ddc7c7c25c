"""Tests for periodically refitting the isolation forest on streaming data."""

import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.plain_forest import reference_anomaly_scores
from tests.support import (
    assert_same_rows,
    ts_at,
    write_feed_file,
    make_log_line,
    rows_of,
    to_sorted_tuples,
    write_tables,
)
from tocsin.plans.live import stream_forest_refit_job
from tocsin.session import changed_settings
from tocsin.sinks.tables import SnapshotTable
from tocsin.streaming.refit import PeriodicRefitScorer

PERIOD, LOOKBACK, DRIFT, PERIODS = 60, 120, 3, 7


def make_drifting_lines():
    """Generate log lines whose message lengths repeat each period, with 500 characters added from period DRIFT on."""
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(4, 0.5)) for _ in range(300)]
    return [
        make_log_line(
            PERIOD * period + index / 5,
            "x" * (length + 500 * (period >= DRIFT)),
            delay=0,
        )
        for period in range(PERIODS)
        for index, length in enumerate(lengths)
    ]


@pytest.fixture(scope="module")
def backfilled(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("drift"), log_lines=make_drifting_lines()
    )
    return rows_of(
        stream_forest_refit_job(
            spark, data_dir, refit_seconds=PERIOD, lookback_seconds=LOOKBACK
        )
    )


def test_each_period_is_scored_by_model_trained_on_its_lookback_window(backfilled):
    periods = [
        [row for row in backfilled if row["model_at"] == ts_at(PERIOD * period)]
        for period in range(PERIODS)
    ]
    assert [{row["window_lines"] for row in rows} for rows in periods] == [
        {0},
        {300},
        *[{600}] * 5,
    ]
    assert {(row["score"], row["cutoff"], row["is_anomaly"]) for row in periods[0]} == {
        (None, None, False)
    }
    # These periods contain the same messages as their training windows.
    for rows, copies in [(periods[1], 1), (periods[-1], 2)]:
        features = [(row["message_length"], 0) for row in rows] * copies
        scores = [row["score"] for row in rows] * copies
        assert (
            np.abs(np.subtract(scores, reference_anomaly_scores(features))).mean()
            < 0.02
        )
        assert [row["cutoff"] for row in rows] == pytest.approx(
            [np.percentile(scores, 95)] * 300
        )


def test_anomaly_rate_recovers_from_drift_regardless_of_batching(
    spark, service, feed_of, backfilled, monkeypatch
):
    feed = feed_of("log_lines")
    lines = make_drifting_lines()
    job = PeriodicRefitScorer(service, feed, PERIOD, LOOKBACK)
    # Out-of-order arrival: the first batch includes a line from the third period but omits the last line of the second.
    write_feed_file(feed, [*lines[:599], lines[600]])
    service.run()
    write_feed_file(feed, [lines[599], *lines[601:1000]])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job._marked, "append", lambda *_: 1 / 0)
        service.run()
    write_feed_file(feed, lines[1000:])
    service.run()

    assert_same_rows(rows_of(job.read()), backfilled)
    anomaly_rates = [
        rate for _, rate in to_sorted_tuples(job.marked_shares(), "model_at", "share")
    ]
    assert anomaly_rates[DRIFT] == 1 and all(
        0.03 <= anomaly_rates[period] <= 0.05 for period in (1, 2, -2, -1)
    )
    assert job.models.read().count() == PERIODS
    vector_counts_df = SnapshotTable(spark, f"{service.output}/vector_counts").read()
    assert (
        vector_counts_df.select("model_at").distinct().count() == LOOKBACK // PERIOD + 1
    )


def test_micro_batch_writes_lines_once_without_shuffling_them(
    spark, service, feed_of, written_plans, monkeypatch
):
    written_counts = []
    original_parquet = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_parquet(writer, path, **options)
        if "message" in writer._df.columns:
            written_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    feed = feed_of("log_lines")
    job = PeriodicRefitScorer(service, feed, PERIOD, LOOKBACK)
    write_feed_file(feed, make_drifting_lines()[:500])
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        service.run()
    assert sum(written_counts) == job.read().count() == 500
    counting_plan, scoring_plan = [
        plan for plan in written_plans if "ExistingRDD" in plan
    ]
    assert (
        "partial_count" in counting_plan
        and "Exchange hashpartitioning" not in scoring_plan
    )
