"""Backfill by replaying stored tables through a streaming service in their original arrival order."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import datetime
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tocsin import files
from tocsin.functions.clock import HOUR, MICROS_PER_SECOND
from tocsin.session import UNSORTED_WRITE_SETTINGS, changed_settings
from tocsin.sinks.tables import CommitDirectory
from tocsin.sources.tables import compute_equal_periods
from tocsin.streaming.feeds import END_OF_TIME, Feed
from tocsin.streaming.service import StreamingService, restarted_if_slow

# Average chunk size: enough rows to keep each core busy, capped at the maximum for a whole micro-batch.
PORTION_ROWS_PER_CORE = 250_000
MAX_PORTION_ROWS = 50_000_000

# Every micro-batch accesses the state of all active keys and rereads its lookback, however little time it spans.
# Splitting a larger fleet's data into ever shorter chunks would make that work quadratic in the fleet size.
_CHUNK_SECONDS = HOUR

# Each state store writes files in every micro-batch, so a small table gets only one store per this many rows.
_MIN_ROWS_PER_STATE_STORE = 40_000


def _compute_chunk_count(rows: int, duration_micros: int, num_cores: int) -> int:
    """Return the number of chunks for a row count of ``rows`` that arrived over ``duration_micros``."""
    target_chunks = min(
        rows / (PORTION_ROWS_PER_CORE * num_cores),
        duration_micros / (_CHUNK_SECONDS * MICROS_PER_SECOND),
    )
    return math.ceil(max(target_chunks, rows / MAX_PORTION_ROWS))


def _stage_chunks(
    rows: DataFrame, feed: Feed, at_least: int, ending: datetime
) -> tuple[int, list[str]]:
    """Return a table's row count and the directories of its remaining chunks. The last chunk contains a heartbeat.

    The first call for a feed writes the chunks in a single pass. Later calls must pass the same table.
    """
    staging = CommitDirectory(feed.spark, f"{feed.path}-staging")
    row_count, checksum = rows.selectExpr(
        "count(*)", f"try_sum(pmod(xxhash64({feed.arrival}), 65536))"
    ).first()
    marker_file = f"_ROWS-{row_count}-{checksum}"
    if staging.latest() is None:
        start_micros, duration_micros = compute_equal_periods(rows, feed.arrival, 1)
        num_chunks = max(
            at_least,
            _compute_chunk_count(
                row_count, duration_micros, feed.spark.sparkContext.defaultParallelism
            ),
        )
        chunk_micros = (duration_micros - 1) // num_chunks + 1
        chunk_id = F.expr(
            f"lpad((unix_micros({feed.arrival}) - {start_micros}) div {chunk_micros}, 8, '0')"
        )
        with staging.commit() as commit_dir, changed_settings(
            feed.spark, UNSORTED_WRITE_SETTINGS
        ):
            feed.write(rows.withColumn("portion", chunk_id), commit_dir, "portion")
            feed.heartbeat(ending, f"{commit_dir}/portion={num_chunks - 1:08d}")
            files.touch(feed.spark, f"{commit_dir}/{marker_file}")
    elif not files.exists(feed.spark, f"{staging.latest()}/{marker_file}"):
        raise ValueError(
            f"{feed.table} has changed since this backfill began, and a backfill ends with its table; "
            "choose a new output folder, or run the job on an inbox to take in rows as they come"
        )
    return row_count, files.glob(feed.spark, f"{staging.latest()}/portion=*")


def _process_all_available(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.processAllAvailable()


@restarted_if_slow
def replay(
    service: StreamingService,
    tables: Mapping[Feed, DataFrame],
    at_least: int = 2,
    ending: datetime = END_OF_TIME,
) -> None:
    """Run a service, replay each table into its feed chunk by chunk, and stop after a heartbeat at ``ending``.

    An interrupted backfill resumes with the remaining chunks. Each chunk is published with a single rename, so the
    feeds' file system must support atomic directory renames, as HDFS does.
    """
    spark = service.spark
    row_counts, staged_chunks = zip(
        *(_stage_chunks(df, feed, at_least, ending) for feed, df in tables.items())
    )
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    num_partitions = min(
        num_partitions, max(math.ceil(sum(row_counts) / _MIN_ROWS_PER_STATE_STORE), 2)
    )
    # Results finalized by one chunk are emitted with the next, which saves one micro-batch per chunk.
    settings = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    with service.running("0 seconds", settings) as queries:
        for chunk_dirs in list(zip_longest(*staged_chunks)) or [()]:
            for feed, chunk_dir in zip(tables, chunk_dirs):
                if chunk_dir is not None:
                    files.move(
                        spark,
                        chunk_dir,
                        f"{feed.path}/portion-{chunk_dir.rpartition('=')[2]}",
                    )
            _process_all_available(queries)
        # A second heartbeat triggers the micro-batch that emits the results finalized by the first.
        if watermarked_feeds := [feed for feed in tables if feed.has_watermark]:
            watermarked_feeds[0].heartbeat(ending)
            _process_all_available(queries)
