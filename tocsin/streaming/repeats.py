"""Stream deduplication with bounded state, however late the duplicates arrive.

Keyed state holds the IDs of the last hour, and timers evict them. A duplicate has the same event time as its original,
so the state alone is enough for recent rows. Only older rows are looked up in a table of all IDs, using min/max
statistics and Bloom filters for data skipping.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tocsin.functions.clock import HOUR
from tocsin.scratch import materialize
from tocsin.sinks.tables import LookupTable
from tocsin.streaming.keyed import by_key
from tocsin.streaming.service import StreamingService

DEDUP_TTL_SECONDS = HOUR

# Up to this many IDs are pushed down to the Parquet reader as an IN filter, which lets it use Bloom filters.
_MOST_PROBES = 1000


class StreamDeduplicator:
    """Detects duplicates in a stream, using the ID column ``key`` and the event-time column ``time``."""

    def __init__(
        self,
        service: StreamingService,
        name: str,
        key: str,
        time: str,
        ttl_seconds: int = DEDUP_TTL_SECONDS,
    ):
        self._key = key
        self._time = time
        self._memory_seconds = ttl_seconds
        self.ids = LookupTable(
            service.spark, f"{service.output}/{name}_ids", f"{key} bigint", key
        )

    def sightings(self, rows: DataFrame) -> DataFrame:
        """Return one row per key and micro-batch, with a ``copies`` count and ``is_first`` (null if unknown).

        Rows with a null key all pass through. Call :meth:`settle` on each micro-batch.
        """
        # Converted to a long, the column no longer counts as event time, so the watermark fires timers but drops no rows.
        watermarked_df = rows.withWatermark(self._time, "0 seconds").withColumn(
            self._time, F.unix_micros(self._time)
        )
        watermarked_df = watermarked_df.withColumn(
            "_salt", F.when(F.isnull(self._key), F.hash(*rows.columns))
        )
        schema = (
            watermarked_df.schema.toNullable()
            .add("copies", "long")
            .add("is_first", "boolean")
        )
        flagged_df = by_key(
            watermarked_df,
            [self._key, "_salt"],
            _RecentIdsProcessor(self._time, self._memory_seconds),
            schema,
            timers=True,
        )
        return flagged_df.withColumn(self._time, F.timestamp_micros(self._time)).drop(
            "_salt"
        )

    def settle(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Resolve null ``is_first`` flags against the ID table, and append the new IDs to it."""
        key = F.col(self._key)
        unresolved_df = batch_df.filter("is_first is null").select(self._key)
        if lookup_ids := [row[0] for row in unresolved_df.take(_MOST_PROBES + 1)]:
            stored_ids_df = self.ids.read_before(batch_id)
            if len(lookup_ids) <= _MOST_PROBES:
                stored_ids_df = stored_ids_df.filter(key.isin(lookup_ids))
            else:
                # The range may cover every ID ever seen, so it must not be broadcast.
                stored_ids_df = stored_ids_df.filter(
                    key.between(*unresolved_df.agg(F.min(key), F.max(key)).first())
                ).hint("merge")
            joined_df = batch_df.join(
                stored_ids_df.select(key, F.lit(True).alias("is_stored")),
                self._key,
                "left",
            )
            resolved_df = joined_df.withColumn(
                "is_first", F.expr("nvl(is_first, is_stored is null)")
            )
            batch_df = materialize(resolved_df.select(batch_df.columns))
        self.ids.append(
            batch_df.filter(F.col("is_first") & key.isNotNull()).select(key), batch_id
        )
        return batch_df


class _RecentIdsProcessor(StatefulProcessor):
    def __init__(self, time: str, ttl_seconds: int):
        self._time = time
        self._memory_millis = ttl_seconds * 1000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle, self._seen = handle, handle.getValueState("seen", "seen boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if key[0] is None:
            yield from (Row(**row.asDict(), copies=1, is_first=True) for row in rows)
            return
        row, is_first = next(rows), None
        if self._seen.exists():
            is_first = False
        elif (
            expiry_ms := row[self._time] // 1000 + self._memory_millis
        ) > timerValues.getCurrentWatermarkInMs():
            is_first = True
            self._seen.update((True,))
            self._handle.registerTimer(expiry_ms)
        yield Row(**row.asDict(), copies=1 + sum(1 for _ in rows), is_first=is_first)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self._seen.clear()
        return iter(())
