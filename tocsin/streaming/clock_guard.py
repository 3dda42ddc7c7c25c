"""Quarantine collected log lines with excessive clock skew before they reach the streaming log jobs.

Each line is classified solely by its own skew (event time minus arrival time). Hosts therefore never affect each
other, and future-dated lines are quarantined before their timestamps can affect downstream state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import MICROS_PER_SECOND, RUN_INTERVAL_SECONDS, floor_div
from tocsin.functions.text import or_default
from tocsin.operators.log_lines import MAX_CLOCK_SKEW_SECONDS, clock_skew_micros
from tocsin.scratch import cached, materialize
from tocsin.sinks.tables import (
    AppendTable,
    KeyedTable,
    PendingRowBuffer,
    write_in_parallel,
)
from tocsin.streaming.feeds import Feed, FeedWatermark, publish_batch
from tocsin.streaming.logs import MAX_LATENESS_SECONDS
from tocsin.streaming.service import StreamingService

_WINDOW_KEY = ["host", "window_end"]
_LEAD_SCHEMA = (
    "host string, window_end timestamp, offset_us bigint, kind string, ts_ns bigint"
)
_REPORT_SCHEMA = (
    "host string, window_end timestamp, offset_us bigint, accepted_lines bigint, late_lines bigint, "
    "future_lines bigint, progress_ns bigint"
)

# Width of the value buckets used to locate a median. Only the bucket containing the median is sorted.
_BAND_WIDTH = 1 << 16


def guard_clocks(
    service: StreamingService,
    feed: Feed,
    max_lead_seconds: int = MAX_CLOCK_SKEW_SECONDS,
    max_delay_seconds: int = MAX_LATENESS_SECONDS,
) -> AppendTable:
    """Route incoming lines to ``future_lines``, ``late_lines`` or the ``accepted`` feed, and report clock offsets.

    Heartbeats are forwarded with the accepted lines. ``clock_offsets`` gets one row per host and five-minute
    arrival-time window, and ``host_clocks`` stores the latest row for each host.
    """
    spark, output = service.spark, service.output
    status = F.when(
        clock_skew_micros() > max_lead_seconds * MICROS_PER_SECOND, "future"
    )
    status = status.when(
        clock_skew_micros() < -max_delay_seconds * MICROS_PER_SECOND, "late"
    ).otherwise("accepted")
    clock_offsets = AppendTable(spark, f"{output}/clock_offsets", _REPORT_SCHEMA)
    host_clocks = KeyedTable(spark, f"{output}/host_clocks", _REPORT_SCHEMA, ["host"])
    # Nearly every line has a distinct skew, so buffer the values in files instead of keeping one state row each.
    skew_buffer = PendingRowBuffer(spark, f"{output}/waiting_leads", _LEAD_SCHEMA)
    watermark = FeedWatermark(spark, f"{output}/lead_clock", feed)

    def route_lines(batch_df: DataFrame, batch_id: int) -> None:
        def quarantine_lines(kind: str) -> None:
            lines = (
                batch_df.filter(status == kind)
                .drop("heartbeat")
                .withColumn("lead_us", clock_skew_micros())
            )
            AppendTable(spark, f"{output}/{kind}_lines").append(lines, batch_id)

        with cached(batch_df):
            write_in_parallel(
                spark,
                lambda: quarantine_lines("future"),
                lambda: quarantine_lines("late"),
            )
            publish_batch(
                batch_df.filter(status == "accepted"),
                f"{output}/accepted/{feed.table}",
                batch_id,
            )

    def write_offset_report(skews: DataFrame, batch_id: int) -> None:
        totals = skews.groupBy(*_WINDOW_KEY).agg(
            *(
                F.expr(f"sum(if(kind = '{kind}', count, 0)) as {kind}_lines")
                for kind in ("accepted", "late", "future")
            ),
            F.expr("max(ts_ns) filter (where kind = 'accepted') as progress_ns"),
        )
        prev_df = host_clocks.read(before=batch_id).selectExpr(
            "host", "progress_ns as earlier_ns"
        )
        windows = (
            compute_lower_medians(skews, _WINDOW_KEY, "offset_us")
            .join(totals, _WINDOW_KEY)
            .join(prev_df, "host", "left")
        )
        progress = F.greatest(
            "earlier_ns",
            F.max("progress_ns").over(Window.partitionBy("host").orderBy("window_end")),
        )
        clock_offsets.append(
            windows.withColumn("progress_ns", progress).drop("earlier_ns"), batch_id
        )
        latest = (
            clock_offsets.read([batch_id])
            .groupBy("host")
            .agg(F.expr("max_by(struct(*), window_end) as newest"))
        )
        host_clocks.put(latest.select("newest.*"), batch_id)

    def get_cutoff(micros: int | None) -> int | None:
        return (
            None
            if micros is None
            else (micros // MICROS_PER_SECOND - max_delay_seconds)
            // RUN_INTERVAL_SECONDS
            * RUN_INTERVAL_SECONDS
        )

    def close_windows(batch_df: DataFrame, batch_id: int) -> None:
        prev_cutoff = get_cutoff(watermark.before(batch_id))
        cutoff = get_cutoff(watermark.advance(batch_df, batch_id))
        end_seconds = F.unix_seconds("window_end")
        new_df = batch_df.drop("received_at", "heartbeat")
        new_df = new_df.filter(
            end_seconds.isNotNull()
            if prev_cutoff is None
            else end_seconds > prev_cutoff
        )
        if cutoff == prev_cutoff:
            skew_buffer.append(new_df, batch_id)
            return
        pending_df = skew_buffer.read(before=batch_id).unionByName(new_df)
        skew_buffer.replace(pending_df.filter(end_seconds > cutoff), batch_id)
        if not (ready_df := pending_df.filter(end_seconds <= cutoff)).isEmpty():
            write_offset_report(ready_df.withColumn("count", F.lit(1)), batch_id)

    window_end = F.timestamp_seconds(
        (floor_div("unix_seconds(received_at)", RUN_INTERVAL_SECONDS) + 1)
        * RUN_INTERVAL_SECONDS
    )
    skew_cols = {
        "host": or_default("host"),
        "window_end": window_end,
        "offset_us": clock_skew_micros(),
        "kind": status,
    }
    skews = feed.rows_and_heartbeats.withColumns(skew_cols).select(
        *skew_cols, "ts_ns", "received_at", "heartbeat"
    )
    feed.has_watermark = True
    service.each_batch(feed.rows_and_heartbeats, "guard", route_lines)
    service.each_result(skews, "offsets", close_windows)
    return clock_offsets


def compute_lower_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's exact median of integers weighted by ``count``, taking the lower of two middle values."""
    window = Window.partitionBy(*keys)
    bucketed = counts.withColumn("band", floor_div(value_col, _BAND_WIDTH))
    buckets = bucketed.groupBy(*keys, "band").agg(F.sum("count").alias("size"))
    preceding_count = F.sum("size").over(window.orderBy("band")) - F.col("size")
    buckets = buckets.withColumn(
        "wanted", F.shiftright(F.sum("size").over(window) + 1, 1) - preceding_count
    )
    candidates = bucketed.join(
        materialize(buckets.filter("wanted between 1 and size")).hint("shuffle_hash"),
        [*keys, "band"],
    )
    candidates = candidates.groupBy(*keys, "band", "wanted", value_col).agg(
        F.sum("count").alias("count")
    )
    candidates = candidates.withColumn(
        "reached", F.sum("count").over(window.orderBy(value_col))
    )
    return candidates.filter("wanted between reached - count + 1 and reached").select(
        *keys, value_col
    )
