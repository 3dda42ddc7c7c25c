"""Streaming feeds: directories that receive the Parquet files of one input table, oldest rows first.

A watermark only advances when rows arrive. To keep an idle feed from delaying results, its producer can send a
heartbeat, which guarantees that no older rows will follow, or close the feed when there is no more data.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tocsin import files
from tocsin.functions.clock import MICROS_PER_SECOND, epoch_nanos
from tocsin.functions.documents import with_parsed_json
from tocsin.sinks.tables import SnapshotTable
from tocsin.sources.tables import SCHEMAS

# The column that defines each table's arrival order.
ARRIVAL_COLUMNS = {
    "log_lines": "received_at",
    "log_responses": "fetched_at",
    "metric_responses": "fetched_at",
    "alert_webhooks": "received_at",
    "check_readings": "ts",
    "metric_samples": "ts",
}

# Out-of-order tolerance in seconds. Results are delayed by this much; rows that exceed it go to a side table.
DISORDER_SETTING = "spark.tocsin.disorderSeconds"

# Default tolerance by arrival column. Ingestion times are set by the receiver, while event times come from many clocks.
DEFAULT_DISORDER_SECONDS = {"received_at": 1, "fetched_at": 1, "ts": 60}

# Maximum input bytes per micro-batch, so that a backlog is processed in bounded batches.
BATCH_BYTES_SETTING = "spark.tocsin.maxBatchBytes"
DEFAULT_BATCH_BYTES_PER_CORE = 16 << 20

END_OF_TIME = datetime(9999, 1, 1, tzinfo=timezone.utc)

_ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# A task reads whole row groups. At the default 128 MB, the few files in one delivery would leave most cores idle.
_ROW_GROUP_BYTES = 4 << 20


def publish_batch(rows: DataFrame, directory: str, batch_id: int) -> None:
    """Publish a batch to a streaming source directory with a single rename. Idempotent if the batch is retried."""
    spark = rows.sparkSession
    target_path = f"{directory}/batch-{batch_id:010d}"
    if not files.exists(spark, target_path):
        rows.write.parquet(staging_path := f"{directory}-staging/{uuid.uuid4().hex}")
        files.make_directory(spark, directory)
        files.move(spark, staging_path, target_path)


class Feed:
    """A streaming file source backed by the ``inbox`` subdirectory named after a table.

    With ``in_portions``, the producer limits the size of each delivery, so a micro-batch reads all available files.
    """

    def __init__(
        self, spark: SparkSession, inbox: str, table: str, in_portions: bool = False
    ):
        self.spark = spark
        self.table = table
        self.path = f"{inbox}/{table}"
        self.in_portions = in_portions
        self.arrival = ARRIVAL_COLUMNS[table]
        self.has_watermark = False
        out_of_order_seconds = spark.conf.get(
            DISORDER_SETTING, str(DEFAULT_DISORDER_SECONDS[self.arrival])
        )
        self.disorder_seconds = max(int(out_of_order_seconds), 1)
        files.make_directory(spark, self.path)

    def write(self, rows: DataFrame, directory: str, *partition_by: str) -> None:
        """Write rows in this feed's file format."""
        rows.write.partitionBy(*partition_by).option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(directory)

    def heartbeat(self, timestamp: datetime, directory: str | None = None) -> None:
        """Write a file with a ``heartbeat`` column, signaling that no rows older than ``timestamp`` will arrive."""
        micros = epoch_nanos(timestamp) // 1000
        heartbeat_df = self.spark.range(1, numPartitions=1).selectExpr(
            f"timestamp_micros({micros}) as heartbeat"
        )
        self.write(
            heartbeat_df,
            f"{directory or self.path}/heartbeat-{timestamp:%Y%m%d}-{uuid.uuid4().hex}",
        )

    def close(self) -> None:
        """Signal the end of the stream so that all pending results are finalized."""
        self.heartbeat(END_OF_TIME)

    @cached_property
    def rows_and_heartbeats(self) -> DataFrame:
        """The combined stream of data rows and heartbeats. ``heartbeat`` is null for data rows."""
        return (
            self._reader()
            .schema(f"{SCHEMAS[self.table]}, heartbeat timestamp")
            .parquet(self.path)
        )

    def _reader(self) -> DataStreamReader:
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if not self.in_portions:
            default_bytes = (
                DEFAULT_BATCH_BYTES_PER_CORE
                * self.spark.sparkContext.defaultParallelism
            )
            reader = reader.option(
                "maxBytesPerTrigger",
                self.spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)),
            )
        return reader

    def rows(self) -> DataFrame:
        """Return the stream of data rows, read with the table's declared schema."""
        return self.rows_and_heartbeats.filter("heartbeat is null").drop("heartbeat")

    def heartbeats(self) -> DataFrame:
        """Return the stream of ``heartbeat`` timestamps, excluding the end-of-stream marker."""
        return self.rows_and_heartbeats.select("heartbeat").filter(
            F.col("heartbeat") < F.lit(END_OF_TIME)
        )

    def paced(self, rows: DataFrame, time_col: str, delay_seconds: int) -> DataFrame:
        """Add a watermark to rows derived from this feed. Heartbeats also advance it, and arrival times cap it.

        Without the cap, one sender with a fast clock would close all windows early. Spark uses the minimum of a
        query's watermarks, so the cap is a second watermark on arrival times, in a branch that emits no rows.

        Apply filters before this step: the optimizer would push a later filter below the watermark, where it
        would drop the heartbeats.
        """
        self.has_watermark, delay = (
            True,
            f"{delay_seconds + self.disorder_seconds} seconds",
        )
        # No older rows follow a heartbeat, so shift it forward to cancel the out-of-order tolerance.
        heartbeat_expr = f"timestamp_micros(unix_micros(heartbeat) + {self.disorder_seconds * MICROS_PER_SECOND})"
        heartbeats = self.rows_and_heartbeats.filter("heartbeat is not null")
        combined = rows.unionByName(
            heartbeats.selectExpr(
                f"{heartbeat_expr} as {time_col}", f"{heartbeat_expr} as beat"
            ),
            True,
        )
        watermarked = (
            combined.withWatermark(time_col, delay)
            .filter(f"not {time_col} <=> beat")
            .drop("beat")
        )
        arrival_times = self.rows_and_heartbeats.selectExpr(
            f"nvl({heartbeat_expr}, {self.arrival}) as {time_col}"
        )
        watermark_cap = arrival_times.withWatermark(time_col, delay).filter(
            f"{time_col} is null"
        )
        return watermarked.unionByName(watermark_cap, allowMissingColumns=True)


class RawFeed(Feed):
    """A feed of JSON Lines files. Each record holds a raw ``body`` string and the table's other columns.

    Timestamps are ISO 8601 strings, in UTC unless a zone is given. A heartbeat is the line ``{"heartbeat": time}``.
    """

    def write(self, rows: DataFrame, directory: str, *partition_by: str) -> None:
        rows.write.partitionBy(*partition_by).options(
            timeZone="UTC", timestampFormat=_ISO_MICROS
        ).json(directory)

    @cached_property
    def rows_and_heartbeats(self) -> DataFrame:
        """The parsed stream. Lines that are malformed or lack an id or time are null except for the raw text in ``unreadable``."""
        schema = f"{SCHEMAS[self.table]}, heartbeat timestamp"
        lines = with_parsed_json(
            self._reader().text(self.path).filter("trim(value) <> ''"), "value", schema
        )
        key, arrival_time = (
            F.col("document")[name]
            for name in (StructType.fromDDL(schema).names[0], self.arrival)
        )
        is_valid = F.when(key.isNull(), F.isnotnull("document.heartbeat")).otherwise(
            arrival_time.isNotNull()
        )
        columns = F.when(is_valid, F.col("document")).alias("row"), F.when(
            ~is_valid, F.col("value")
        ).alias("unreadable")
        return lines.select(*columns).select("row.*", "unreadable")


class FeedWatermark:
    """Track a feed's watermark per batch: the epoch microsecond before which all rows have arrived, or None if no data yet."""

    def __init__(self, spark: SparkSession, path: str, feed: Feed):
        self._times = SnapshotTable(spark, path, "micros bigint")
        self._reading = f"nvl(unix_micros(heartbeat), unix_micros({feed.arrival}) - {feed.disorder_seconds * MICROS_PER_SECOND})"

    def before(self, batch_id: int) -> int | None:
        """Return the watermark reached by the batches before ``batch_id``."""
        return self._times.read(before=batch_id).agg(F.max("micros")).first()[0]

    def advance(self, batch: DataFrame, batch_id: int) -> int | None:
        """Update the watermark from a batch of rows and heartbeats, and return the new value."""
        watermarks = self._times.read(before=batch_id).union(
            batch.selectExpr(self._reading)
        )
        self._times.replace(watermarks.agg(F.max("micros").alias("micros")), batch_id)
        return self.before(batch_id + 1)
