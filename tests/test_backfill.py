"""Tests for the number of backfill batches, which matters because per-batch overhead grows with fleet size."""

import pytest
from pyspark.sql import functions as F

from tests.support import ts_at, make_df
from tocsin.session import changed_settings
from tocsin.streaming import replay
from tocsin.streaming.feeds import END_OF_TIME


def count_backfill_chunks(feed, num_rows):
    """Return the number of backfill chunks staged for ``num_rows`` rows arriving over three hours."""
    df = make_df(
        feed.spark,
        feed.table,
        [{feed.arrival: ts_at(10_800 * i / num_rows)} for i in range(num_rows)],
    )
    return len(replay._stage_chunks(df, feed, 2, END_OF_TIME)[1])


@pytest.mark.parametrize(
    "table",
    [
        "log_lines",
        "check_readings",
    ],
)
def test_larger_fleet_increases_chunk_size_not_chunk_count(
    spark, feed_of, monkeypatch, table
):
    monkeypatch.setattr(replay, "PORTION_ROWS_PER_CORE", 1)
    assert (
        count_backfill_chunks(
            feed_of(table), 10 * spark.sparkContext.defaultParallelism
        )
        == 3
    )


def test_max_chunk_size_forces_additional_chunks(feed_of, monkeypatch):
    monkeypatch.setattr(replay, "PORTION_ROWS_PER_CORE", 1)
    monkeypatch.setattr(replay, "MAX_PORTION_ROWS", 40)
    assert count_backfill_chunks(feed_of("log_lines"), 200) == 5


def test_chunk_written_by_one_task_is_read_as_multiple_partitions(spark, feed_of):
    columns = "timestamp_millis(id) as received_at", "sha2(string(id), 256) as message"
    _, (chunk_path,) = replay._stage_chunks(
        spark.range(250_000, numPartitions=1).selectExpr(*columns),
        feed_of("log_lines"),
        1,
        END_OF_TIME,
    )
    with changed_settings(spark, {"spark.sql.files.minPartitionNum": "4"}):
        partition_counts_df = (
            spark.read.parquet(chunk_path, recursiveFileLookup=True)
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < 200_000
