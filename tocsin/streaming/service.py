"""Streaming services: groups of queries that share one output directory, which also holds their checkpoints."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import wraps
from itertools import chain

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tocsin import files
from tocsin.scratch import materialize, scratch_scope
from tocsin.session import (
    SMALL_ARROW_BATCH_SETTINGS,
    STATE_STORE_SETTINGS,
    changed_settings,
)
from tocsin.streaming.feeds import publish_batch

BatchHandler = Callable[[DataFrame, int], None]

# A query copies its session's settings at startup. This lock serializes services that temporarily override them.
_start_lock = threading.Lock()

_MAX_START_ATTEMPTS = 5


@dataclass(frozen=True)
class SinkTable:
    """A table that Spark's built-in file sink appends to."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema.toDDL()).parquet(self.path)


@dataclass(frozen=True)
class Relay:
    """An intermediate directory that passes rows from one query to the next. Each batch is published atomically."""

    spark: SparkSession
    path: str
    schema: str

    def send(self, df: DataFrame, batch_id: int) -> None:
        publish_batch(df.to(StructType.fromDDL(self.schema)), self.path, batch_id)

    def rows(self) -> DataFrame:
        files.make_directory(self.spark, self.path)
        return self.spark.readStream.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )


def restarted_if_slow(run: Callable[..., None]) -> Callable[..., None]:
    """Retry from the checkpoints if a stateful operator's Python worker exceeds Spark's 10-second connection timeout."""

    @wraps(run)
    def wrapper(*args, **kwargs) -> None:
        for attempts_left in reversed(range(_MAX_START_ATTEMPTS)):
            try:
                return run(*args, **kwargs)
            except StreamingQueryException as error:
                if (
                    not attempts_left
                    or "Python worker failed to connect back" not in str(error)
                ):
                    raise

    return wrapper


class StreamingService:
    """Registers and runs a streaming job's queries. Rerunning with the same ``output`` resumes from the checkpoints."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output
        self._stages: list[list[DataStreamWriter]] = [[]]

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        writer = df.writeStream.outputMode("append").option(
            "checkpointLocation", f"{self.output}/checkpoints/{name}"
        )
        self._stages[-1].append(writer)
        return writer

    def relay(self, name: str, schema: str) -> Relay:
        """Create a relay. Call :meth:`next_stage` between registering its upstream and downstream queries."""
        return Relay(self.spark, f"{self.output}/{name}", schema)

    def next_stage(self) -> None:
        """Start a new stage. Queries registered from now on catch up only after those of earlier stages."""
        self._stages.append([])

    def append(self, df: DataFrame, name: str) -> SinkTable:
        """Append a stream to the table ``name`` with exactly-once semantics."""
        table = SinkTable(self.spark, f"{self.output}/{name}", df.schema)
        self._writer(df, name).format("parquet").option("path", table.path)
        return table

    def each_batch(self, df: DataFrame, name: str, handler: BatchHandler) -> None:
        """Call ``handler`` with each micro-batch and its ID. The last batch may be reprocessed after a restart."""
        self._writer(df, name).foreachBatch(handler)

    def each_result(self, df: DataFrame, name: str, handler: BatchHandler) -> None:
        """Like ``each_batch``, but for the output of a stateful operator, which must be computed exactly once.

        Each micro-batch is materialized so that ``handler`` can read it repeatedly. Empty batches are skipped.
        """

        @scratch_scope()
        def materialize_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            materialized_df = materialize(batch_df, self.spark)
            if not materialized_df.isEmpty():
                handler(materialized_df, batch_id)

        self.each_batch(df, name, materialize_and_handle)

    @contextmanager
    def _started(
        self,
        writers: list[DataStreamWriter],
        settings: Mapping[str, str],
        **trigger: str | bool,
    ) -> Iterator[list[StreamingQuery]]:
        queries = []
        try:
            with _start_lock, changed_settings(
                self.spark,
                {**STATE_STORE_SETTINGS, **SMALL_ARROW_BATCH_SETTINGS, **settings},
            ):
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
            yield queries
        finally:
            for query in queries:
                query.stop()

    def running(
        self, every: str, settings: Mapping[str, str] | None = None
    ) -> AbstractContextManager[list[StreamingQuery]]:
        """Run all queries at trigger interval ``every`` within a ``with`` block. ``settings`` apply only to them."""
        return self._started(
            list(chain(*self._stages)), settings or {}, processingTime=every
        )

    @restarted_if_slow
    def run(self, every: str | None = None) -> None:
        """Run indefinitely at trigger interval ``every`` or, if omitted, until all available data is processed.

        If a query fails, the others are stopped and its error is raised.
        """
        stages = (
            [self.running(every)]
            if every
            else [
                self._started(writers, {}, availableNow=True)
                for writers in self._stages
            ]
        )
        for stage in stages:
            with stage as queries:
                while queries:
                    queries = [
                        query for query in queries if not query.awaitTermination(1)
                    ]
