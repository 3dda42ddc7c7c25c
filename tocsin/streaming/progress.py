"""Per-key event-time progress tracking, so that clock skew on one sender cannot affect the others.

Spark's watermark is global to a query. Readings and samples carry only sender-assigned timestamps, so one clock that
runs ahead would advance the watermark for every key. Here a key is finalized only by its own rows and by heartbeats.

This takes two stateful operators. The first maintains each key's ``Timeline`` and sees only summaries. The second
buffers the serialized rows in lanes (salted sub-partitions): a typical key has one, and a hot key has many, spread
across tasks. Both group their entries into state buckets (``Shelf``), so that the number of state store round trips
does not grow with the fleet size.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from tocsin.functions.clock import MICROS_PER_SECOND
from tocsin.operators.log_lines import MAX_CLOCK_SKEW_SECONDS
from tocsin.sinks.tables import AppendTable, write_in_parallel
from tocsin.streaming.feeds import Feed
from tocsin.streaming.keyed import SHELF_BYTES, Shelf, by_key, clocked_by, with_shelf
from tocsin.streaming.service import BatchHandler, StreamingService
from tocsin.streaming.timeline import Span, Timeline, merge_spans, without

# How many seconds a sender's event time may jump ahead before its rows are held back.
MAX_LEAD_SETTING = "spark.tocsin.maxLeadSeconds"

# A key gets one lane per this many of its rows in an Arrow batch.
_ROWS_PER_LANE = 128

_SUMMARY_SCHEMA = "lanes int, arrivals array<array<bigint>>, lane int, packed binary"
_DECISION_SPAN_COLUMNS = ("due", "held", "finished")
_DECISION_SCHEMA = ", ".join(
    ["lane int", *(f"{name} array<array<bigint>>" for name in _DECISION_SPAN_COLUMNS)]
)
_RELEASE_SCHEMA = "role string, due_from bigint, due_until bigint"


class Lookback(NamedTuple):
    """The history a result requires: a number of distinct timestamps (``times``) and a duration (``seconds``)."""

    times: int = 0
    seconds: int = 0

    def start(self, times: np.ndarray, from_ts: int) -> int:
        """Return the earliest timestamp needed for results from ``from_ts`` on, given all sorted distinct ``times``."""
        index = np.searchsorted(times, from_ts)
        return times[max(index - self.times, 0) : index].min(
            initial=from_ts - self.seconds * MICROS_PER_SECOND
        )


def foreach_due_batch(
    service: StreamingService,
    feed: Feed,
    name: str,
    rows: DataFrame,
    keys: Sequence[str],
    lookback: Lookback,
    handle: BatchHandler,
) -> None:
    """Call ``handle`` with a feed's ``rows`` as they become due, together with their ``lookback`` rows.

    Rows must have ``ts`` and ``value`` columns; rows that differ only in value are deduplicated to the maximum. The
    output adds ``due_from`` and ``due_until`` (epoch microseconds), and each timestamp falls within that range in only
    one micro-batch. Rows that arrive after their timestamp is finalized are also written to ``<name>_late``, and rows
    held back because of a clock jump to ``<name>_ahead``.
    """
    spark, keys = service.spark, list(keys)
    lead_seconds = int(spark.conf.get(MAX_LEAD_SETTING, str(MAX_CLOCK_SKEW_SECONDS)))
    lead = (
        max(lead_seconds, feed.disorder_seconds + lookback.seconds) * MICROS_PER_SECOND
    )
    micros_df = rows.withColumn("ts", F.unix_micros("ts"))
    arrow_schema = to_arrow_schema(micros_df.schema.toNullable())
    key_fields = _to_nullable_ddl(rows.select(keys))
    summary_schema = StructType.fromDDL(f"{key_fields}, {_SUMMARY_SCHEMA}")
    packed_df = micros_df.mapInArrow(
        partial(
            _pack_batches,
            keys,
            lead,
            _ROWS_PER_LANE,
            arrow_schema,
            to_arrow_schema(summary_schema),
        ),
        summary_schema,
    )

    summaries_df = clocked_by(
        packed_df.drop("lane", "packed"), feed.rows_and_heartbeats.select("heartbeat")
    )
    timeline_processor = _TimelineProcessor(
        keys, lead, feed.disorder_seconds * MICROS_PER_SECOND, SHELF_BYTES
    )
    decisions_df = by_key(
        with_shelf(summaries_df, keys),
        ["shelf"],
        timeline_processor,
        f"{key_fields}, {_DECISION_SCHEMA}",
        timers=True,
    )
    lanes_df = decisions_df.unionByName(
        packed_df.drop("lanes", "arrivals"), allowMissingColumns=True
    )
    lane_keys = [*keys, "lane"]
    buffer_processor = _LaneBufferProcessor(
        lane_keys, arrow_schema, lookback, SHELF_BYTES
    )
    released_df = by_key(
        with_shelf(lanes_df, lane_keys),
        ["shelf"],
        buffer_processor,
        f"{_RELEASE_SCHEMA}, packed binary",
    )
    unpacked_df = released_df.mapInArrow(
        partial(_unpack_batches, arrow_schema),
        f"{_to_nullable_ddl(micros_df)}, {_RELEASE_SCHEMA}",
    )
    side_tables = {
        role: AppendTable(spark, f"{service.output}/{name}_{role}")
        for role in ("late", "ahead")
    }
    feed.has_watermark = True

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_side_table(role: str) -> None:
            side_tables[role].append(
                batch_df.where(F.col("role") == role).select(rows.columns), batch_id
            )

        due_df = batch_df.where("role = 'due'").drop("role")
        write_in_parallel(
            spark,
            lambda: handle(due_df, batch_id),
            *(partial(write_side_table, role) for role in side_tables),
        )

    service.each_result(
        unpacked_df.withColumn("ts", F.timestamp_micros("ts")), name, process_batch
    )


class _TimelineProcessor(StatefulProcessor):
    """Maintains a timeline per key in a state bucket, and emits batch and heartbeat updates to all the key's lanes."""

    def __init__(
        self, keys: list[str], lead: int, allowed_lateness: int, capacity: int
    ):
        self._keys = keys
        self._tolerances = (lead, allowed_lateness)
        self._capacity = capacity

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._shelf = handle, Shelf(handle, self._capacity)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        self._shelf.load()
        decisions, needs_timer = [], False
        for state_key, summaries in _group_by_state_key(rows, self._keys).items():
            timeline, num_lanes = self._timeline(state_key)
            was_pending = bool(timeline.stretches)
            due, held = timeline.take(
                [arrival for row in summaries for arrival in row.arrivals]
            )
            needs_timer |= bool(timeline.stretches) and not was_pending
            decisions += self._announce(
                state_key,
                timeline,
                max(num_lanes, *(row.lanes for row in summaries)),
                due,
                held,
            )
        if needs_timer:
            self._handle.registerTimer(timerValues.getCurrentWatermarkInMs() or 1)
        self._shelf.save()
        return iter(decisions)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self._shelf.load()
        decisions = []
        needs_timer = False
        watermark_ms = timerValues.getCurrentWatermarkInMs()
        for state_key in self._shelf.names():
            timeline, num_lanes = self._timeline(state_key)
            if timeline.stretches and (due := timeline.promise(watermark_ms * 1000)):
                decisions += self._announce(
                    state_key, timeline, num_lanes, due, held=[]
                )
            needs_timer |= bool(timeline.stretches)
        if needs_timer:
            self._handle.registerTimer(watermark_ms + 1)
        self._shelf.save()
        return iter(decisions)

    def _timeline(self, name: str) -> tuple[Timeline, int]:
        num_lanes, probation_batches, *span_lists = (
            json.loads(entry) if (entry := self._shelf.get(name)) else (0, 0, [], [])
        )
        return (
            Timeline(
                *self._tolerances,
                *(list(map(tuple, spans)) for spans in span_lists),
                probation_batches,
            ),
            num_lanes,
        )

    def _announce(
        self,
        name: str,
        timeline: Timeline,
        lanes: int,
        due: list[Span],
        held: list[Span],
    ) -> list[Row]:
        self._shelf.put(
            name,
            json.dumps(
                [lanes, timeline.doubts, timeline.finished, timeline.stretches]
            ).encode(),
        )
        decision = dict(
            zip(self._keys, json.loads(name)),
            due=due,
            held=held,
            finished=timeline.finished,
        )
        return [Row(lane=lane, **decision) for lane in range(lanes)]


class _LaneBufferProcessor(StatefulProcessor):
    """Buffers a state bucket's lanes. Each holds its share of a key's pending rows and finalized spans' lookback."""

    def __init__(
        self, keys: list[str], layout: pa.Schema, lookback: Lookback, capacity: int
    ):
        self._keys = keys
        self._layout = layout
        self._memory = lookback
        self._capacity = capacity

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._shelf = Shelf(handle, self._capacity)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        self._shelf.load()
        for state_key, group in _group_by_state_key(rows, self._keys).items():
            yield from self._advance(state_key, group)
        self._shelf.save()

    def _advance(self, name: str, rows: list[Row]) -> Iterator[Row]:
        new_batches, decisions = [], []
        for row in rows:
            if row.packed is None:
                decisions.append(row)
            else:
                new_batches.append(_read(row.packed, self._layout))
        due, held, finalized = (
            merge_spans(span for row in decisions for span in row[column])
            for column in _DECISION_SPAN_COLUMNS
        )
        for role, spans in ("late", without(finalized, due)), (
            "ahead",
            without(held, due),
        ):
            for batch in new_batches if spans else ():
                yield from _emit_rows(
                    batch, _in_spans_mask(batch["ts"].to_numpy(), spans), role
                )

        stored_batches = (
            [_read(packed, self._layout)] if (packed := self._shelf.get(name)) else []
        )
        if not stored_batches + new_batches:
            return
        merged = (
            _deduplicate_by_timestamp(stored_batches + new_batches)
            if new_batches
            else stored_batches[0]
        )
        times = merged["ts"].to_numpy()
        lookback_start = partial(self._memory.start, np.unique(times))
        for low, high in due:
            if _in_spans_mask(
                times, [(low - self._memory.seconds * MICROS_PER_SECOND, high)]
            ).any():
                yield from _emit_rows(
                    merged,
                    _in_spans_mask(times, [(lookback_start(low), high)]),
                    "due",
                    low,
                    high,
                )
        retain_mask = ~_in_spans_mask(times, finalized) | _in_spans_mask(
            times, [(lookback_start(high + 1), high) for _, high in finalized]
        )
        self._shelf.put(name, _serialize_batch(merged.filter(retain_mask)))


def _group_by_state_key(rows: Iterable[Row], keys: list[str]) -> dict[str, list[Row]]:
    """Group a state bucket's rows by their JSON-encoded state key."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return {json.dumps(key): group for key, group in groups.items()}


def _to_nullable_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


def _in_spans_mask(times: np.ndarray, spans: Sequence[Span]) -> np.ndarray:
    mask = np.zeros(len(times), bool)
    for low, high in spans:
        mask |= (low <= times) & (times <= high)
    return mask


def _emit_rows(
    rows: pa.RecordBatch, chosen: np.ndarray, role: str, low: int = 0, high: int = 0
) -> Iterator[Row]:
    if chosen.any():
        yield Row(
            role=role,
            due_from=low,
            due_until=high,
            packed=_serialize_batch(rows.filter(chosen)),
        )


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    return rows.serialize().to_pybytes()


def _read(packed: bytes, layout: pa.Schema) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(pa.py_buffer(packed), layout)


def _deduplicate_by_timestamp(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    columns = batches[0].column_names
    if len(rows["ts"].unique()) == len(rows):
        return rows
    groups = pa.table(rows).group_by(
        [name for name in columns if name != "value"], use_threads=False
    )
    deduplicated = groups.aggregate([("value", "max")]).rename_columns(
        {"value_max": "value"}
    )
    return deduplicated.select(columns).combine_chunks().to_batches()[0]


def _pack_batches(
    keys: list[str],
    lead: int,
    lane_rows: int,
    layout: pa.Schema,
    summary: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per key and Arrow batch, with serialized rows in ``packed`` and their segments in ``arrivals``."""
    for batch in filter(len, batches):
        batch = _deduplicate_by_timestamp([batch.cast(layout)]).sort_by("ts")
        packed_rows = []
        indexed = pa.table(
            batch.select(keys).append_column("places", pa.array(np.arange(len(batch))))
        )
        groups = indexed.group_by(keys, use_threads=False).aggregate(
            [("places", "list")]
        )
        row_indices = groups["places_list"].combine_chunks()
        batch, key_offsets = (
            batch.take(row_indices.values),
            row_indices.offsets.to_pylist(),
        )
        times = batch["ts"].to_numpy()
        values = batch["value"].to_numpy()
        segment_offsets = np.union1d(
            key_offsets, np.flatnonzero(np.diff(times) > lead) + 1
        )
        segments = np.column_stack(
            [
                times[segment_offsets[:-1]],
                times[segment_offsets[1:] - 1],
                np.diff(segment_offsets),
            ]
        ).tolist()
        arrivals = (
            segments[first:last]
            for first, last in pairwise(np.searchsorted(segment_offsets, key_offsets))
        )
        for key, (start, end), key_arrivals in zip(
            groups.select(keys).to_pylist(), pairwise(key_offsets), arrivals
        ):
            num_lanes = (end - start - 1) // lane_rows + 1
            lane = crc32(values[start:end], crc32(times[start:end])) % num_lanes
            packed_rows.append(
                key
                | {
                    "lanes": num_lanes,
                    "arrivals": key_arrivals,
                    "lane": lane,
                    "packed": _serialize_batch(batch[start:end]),
                }
            )
        yield pa.RecordBatch.from_pylist(packed_rows, summary)


def _unpack_batches(
    layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        unpacked = [_read(packed, layout) for packed in batch["packed"].to_pylist()]
        rows = pa.concat_batches(unpacked)
        metadata = batch.drop_columns("packed").take(
            np.repeat(np.arange(len(unpacked)), list(map(len, unpacked)))
        )
        yield pa.record_batch(
            rows.columns + metadata.columns, rows.column_names + metadata.column_names
        )
