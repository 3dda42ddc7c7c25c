"""Per-task memory usage stays bounded as the input grows."""

import re

import pyarrow as pa
import pytest

from tests.support import (
    ts_at,
    write_feed_file,
    make_df,
    make_log_line,
    to_sorted_tuples,
    write_tables,
)
from tocsin.operators import raw_checks, series, skew
from tocsin.plans.catalogue import QUERIES


@pytest.mark.parametrize(
    "name",
    [
        "clean_log_lines",
        "stream_forest_scoring",
        "stream_late_lines",
    ],
)
def test_partitioned_write_does_not_sort(spark, written_plans, tmp_path, name):
    assert (
        QUERIES[name](
            spark,
            write_tables(tmp_path, log_lines=[make_log_line(0), make_log_line(7200)]),
        ).count()
        == 2
    )
    (plan,) = [
        plan for plan in written_plans if re.search(r"\b(date|portion)#\d", plan)
    ]
    assert "Sort " not in plan


@pytest.mark.parametrize(
    "summarize",
    [
        lambda samples_df: series.compute_counter_windows(
            series.select_finite_samples(samples_df)
        ),
        lambda samples_df: series.resample(series.select_finite_samples(samples_df)),
        raw_checks.used_percent,
    ],
)
def test_partition_count_scales_with_sample_count(spark, monkeypatch, summarize):
    monkeypatch.setattr(skew, "_USUAL_TASK_ROWS", 10)
    gauge = {
        "site": "s1",
        "metric": "node_memory_MemTotal_bytes",
        "labels": {},
        "value": 1.0,
    }
    for num_samples, expected_partitions in (20, 3), (100, 11):
        samples_df = make_df(
            spark,
            "metric_samples",
            [gauge | {"ts": ts_at(60 * minute)} for minute in range(num_samples)],
        )
        assert summarize(samples_df).rdd.getNumPartitions() == expected_partitions


def test_streaming_job_limits_arrow_batch_size_for_large_rows(service, feed_of):
    def measure_batches(batches):
        return (
            pa.record_batch({"rows": [len(batch)], "size": [batch.nbytes]})
            for batch in batches
        )

    feed = feed_of("log_lines")
    large_rows_df = feed.rows().selectExpr("repeat(message, 50000) as packed")
    batch_stats = service.append(
        large_rows_df.mapInArrow(measure_batches, "rows bigint, size bigint"), "batches"
    )
    write_feed_file(feed, [make_log_line(second) for second in range(200)])
    service.run()
    row_counts, byte_sizes = zip(*to_sorted_tuples(batch_stats.read()))
    assert sum(row_counts) == 200 and max(byte_sizes) < 3 << 20
