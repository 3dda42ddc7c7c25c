"""Delivery tracking for queued messages, based on an external sender's receipts. The library itself sends nothing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tocsin import files
from tocsin.functions.clock import HOUR, floor_div
from tocsin.functions.evaluation import empty_df
from tocsin.functions.text import lookup
from tocsin.scratch import materialize, scratch_scope
from tocsin.sinks import outbox
from tocsin.sinks.tables import SnapshotTable, UpsertTable, write_in_parallel
from tocsin.sources.new_files import NewFiles

MESSAGE_KEY = ["channel", "message_key"]

# The sender writes one receipt per attempt, numbered from 1, with the HTTP response status.
RECEIPT_SCHEMA = "channel string, message_key string, attempt int, status int"

# Success status, retryable statuses, and the maximum number of attempts per channel.
DELIVERED_STATUS = 200
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)
MAX_ATTEMPTS = {"chat": 4, "mail": 1}

_LEDGER_SCHEMA = (
    "channel string, message_key string, ts timestamp, alert_count bigint, "
    "receipts array<struct<attempt: int, is_success: boolean, status: int>>"
)
_UNSENT_SCHEMA = f"{outbox.SCHEMA}, attempts int, last_status int, state string, next_attempt int, is_due boolean"
_HEADER_COLUMNS = [*MESSAGE_KEY, "ts", "alert_count"]
_RECEIPT_COLUMNS = [*MESSAGE_KEY, "attempt", "status"]


def with_delivery_state(entries: DataFrame) -> DataFrame:
    """Derive ``attempts``, ``last_status``, ``state`` and ``next_attempt`` from each message's sorted ``receipts``.

    The state is 'sent' if any attempt succeeded, 'queued' if there are no receipts, 'retry' if another attempt is due,
    and 'failed' otherwise. Conflicting receipts for one attempt resolve to success first, then to the highest status.
    """
    last_receipt = F.try_element_at("receipts", F.lit(-1))
    should_retry = last_receipt["status"].isin(*TRANSIENT_STATUSES) & (
        last_receipt["attempt"] < lookup("channel", MAX_ATTEMPTS, 1)
    )
    state = F.when(F.array_contains("receipts.is_success", True), "sent").when(
        last_receipt.isNull(), "queued"
    )
    return entries.withColumns(
        {
            "attempts": F.size(F.array_distinct("receipts.attempt")),
            "last_status": last_receipt["status"],
            "state": state.when(should_retry, "retry").otherwise("failed"),
            "next_attempt": F.coalesce(last_receipt["attempt"], F.lit(0)) + 1,
        }
    )


class DeliveryLedger:
    """Maintains the ``delivery_ledger`` table. Load cost scales with new and unsent messages, not with sent ones."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self._entries = UpsertTable(spark, f"{output}/delivery_ledger", _LEDGER_SCHEMA)
        self._progress = SnapshotTable(
            spark, f"{output}/outbox_progress", "outbox string, next_number bigint"
        )
        self.unmatched = SnapshotTable(
            spark, f"{output}/unmatched_receipts", f"{RECEIPT_SCHEMA}, reason string"
        )
        self.unsent = SnapshotTable(spark, f"{output}/unsent_messages", _UNSENT_SCHEMA)

    def catch_up(self, outbox_dirs: Sequence[str], receipts_path: str) -> None:
        """Incrementally load messages from ``outbox_dirs`` and receipts from a table that may not exist yet.

        Offsets are committed last, so an interrupted load is replayed on restart.
        """
        spark = self._spark
        offsets = dict(self._progress.read().collect())
        message_dfs = []
        for outbox_dir in dict.fromkeys(outbox_dirs):
            queue = outbox.Outbox(spark, outbox_dir)
            offset_range = range(offsets.get(outbox_dir, 0), queue.next_number())
            message_dfs.append(queue.read(offset_range))
            offsets[outbox_dir] = offset_range.stop

        new_files = None
        receipts = empty_df(spark, RECEIPT_SCHEMA)
        if files.exists(spark, receipts_path):
            new_files = NewFiles(spark, receipts_path, self._output)
            receipts = new_files.rows_of(
                spark.read.schema(RECEIPT_SCHEMA).parquet(receipts_path)
            )
        self.load(reduce(DataFrame.unionByName, message_dfs), receipts)
        self._progress.replace(
            spark.createDataFrame(offsets.items(), self._progress.schema)
        )
        if new_files:
            new_files.mark_seen()

    @scratch_scope()
    def load(self, messages: DataFrame, receipts: DataFrame) -> None:
        """Upsert ``messages`` and ``receipts`` idempotently, in any order. A key must always have the same ``ts``.

        Incomplete or unmatched receipts are quarantined and retried on every load. Unsent messages are written
        with everything a sender needs, and ``is_due`` indicates whether their ``next_attempt`` should be made.
        """
        content_cols = [
            name
            for name in StructType.fromDDL(outbox.SCHEMA).names
            if name not in MESSAGE_KEY
        ]
        queued = messages.groupBy(*MESSAGE_KEY).agg(
            F.max(F.struct(*content_cols)).alias("content")
        )
        queued = materialize(queued.select(*MESSAGE_KEY, "content.*"))
        prev_unsent = self.unsent.read()
        pending = queued.union(
            _shuffle_join_on_message(prev_unsent, queued, "anti").select(queued.columns)
        )
        joined_receipts = materialize(
            self._match(
                receipts.select(_RECEIPT_COLUMNS), pending.select(_HEADER_COLUMNS)
            )
        )

        receipt_expr = f"array(struct(attempt, status = {DELIVERED_STATUS} as is_success, status)) as receipts"
        updates = (
            joined_receipts.filter("reason is null")
            .selectExpr(*_HEADER_COLUMNS, receipt_expr)
            .union(queued.select(*_HEADER_COLUMNS, F.array()))
        )
        existing = _shuffle_join_on_message(
            self._entries.read_hours_of(updates, _epoch_hour()), updates, "semi"
        )
        merged = materialize(_merge_entries(updates.unionByName(existing)))
        self._entries.upsert(
            merged.subtract(existing.select(merged.columns)),
            _epoch_hour(),
            _merge_entries,
        )

        unsent = (
            with_delivery_state(merged)
            .filter("state <> 'sent'")
            .withColumn("is_due", F.expr("state <> 'failed'"))
        )
        unsent = _shuffle_join_on_message(
            unsent, pending.drop("ts", "alert_count"), "inner"
        ).select(prev_unsent.columns)
        write_in_parallel(
            self._spark,
            lambda: self.unmatched.replace(
                joined_receipts.filter("reason is not null").select(
                    *_RECEIPT_COLUMNS, "reason"
                )
            ),
            lambda: self.unsent.replace(
                unsent.unionByName(
                    _shuffle_join_on_message(prev_unsent, merged, "anti")
                )
            ),
        )

    def _match(self, receipts: DataFrame, headers: DataFrame) -> DataFrame:
        """Join new and quarantined receipts to message headers, setting ``reason`` on incomplete or unmatched ones.

        The full ledger is scanned only if an incoming receipt refers to a message that is neither new nor unsent.
        """
        unmatched = _shuffle_join_on_message(receipts, headers, "anti")
        if self._entries.latest() and not unmatched.isEmpty():
            headers = headers.union(
                _shuffle_join_on_message(
                    self._entries.read(), unmatched, "semi"
                ).select(_HEADER_COLUMNS)
            )
        candidates = receipts.union(
            self.unmatched.read().select(_RECEIPT_COLUMNS)
        ).distinct()
        reason_expr = "if(nvl(attempt, 0) < 1 or status is null, 'incomplete', if(ts is null, 'no_message', null))"
        return _shuffle_join_on_message(candidates, headers, "left").withColumn(
            "reason", F.expr(reason_expr)
        )

    def read(self) -> DataFrame:
        """Return every message with its delivery state."""
        return with_delivery_state(self._entries.read()).drop("receipts")


def _shuffle_join_on_message(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Force a sort-merge join. Messages compress so well that Spark would otherwise broadcast them via the driver."""
    return left.join(right.hint("merge"), MESSAGE_KEY, how)


def _epoch_hour() -> Column:
    return floor_div("unix_seconds(ts)", HOUR)


def _merge_entries(entries: DataFrame) -> DataFrame:
    receipts = F.expr(
        "sort_array(array_distinct(flatten(collect_set(receipts)))) as receipts"
    )
    return entries.groupBy(*MESSAGE_KEY, "ts").agg(
        F.max("alert_count").alias("alert_count"), receipts
    )
