"""Crash-safe output tables with idempotent writes.

Every write goes to a new numbered directory under the table path and is committed by adding a marker file.
Readers skip uncommitted directories, so data is never overwritten and partial output is never visible.
Each table supports one writer at a time. Cleanup of superseded directories is left to the storage retention policy.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from posixpath import basename, dirname

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tocsin import files
from tocsin.functions.evaluation import empty_df
from tocsin.scratch import materialize, scratch_scope

_COMMIT_MARKER = "_COMMITTED"


def write_in_parallel(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(write))
            for write in writes
        ]
        for future in futures:
            future.result()


def _parse_commit_number(commit_path: str) -> int:
    return int(basename(commit_path).removeprefix("commit=").partition("-")[0])


class CommitDirectory:
    """A directory of numbered commits. If ``schema`` is omitted, the stored schema is used."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._write_options = write_options or {}

    def commits(self, commit_number: int | None = None) -> list[str]:
        """List completed commits, oldest first, optionally filtered by commit number."""
        return self._commits_starting(
            "" if commit_number is None else f"{commit_number:010d}"
        )

    def _commits_starting(self, prefix: str) -> list[str]:
        return [
            dirname(marker)
            for marker in files.glob(
                self.spark, f"{self.path}/commit={prefix}*/{_COMMIT_MARKER}"
            )
        ]

    def latest(self, before: int | None = None) -> str | None:
        """Return the latest completed commit, optionally limited to commit numbers below ``before``.

        The search uses progressively shorter number prefixes, so a micro-batch avoids listing every old commit.
        """
        if before is None:
            return max(self.commits(), default=None)
        for prefix_length in (9, 8, 6, 0):
            candidates = self._commits_starting(f"{before:010d}"[:prefix_length])
            if earlier_commits := [
                commit for commit in candidates if _parse_commit_number(commit) < before
            ]:
                return earlier_commits[-1]
        return None

    def _last_hundred(self, before: int) -> tuple[int, list[str]]:
        """Return the bucket of the latest commit below ``before``, and that bucket's commits up to and including it.

        A bucket is a range of 100 commit numbers.
        """
        if not (latest := self.latest(before)):
            return 0, []
        bucket = _parse_commit_number(latest) // 100
        return bucket, [
            commit
            for commit in self._commits_starting(f"{bucket:08d}")
            if commit <= latest
        ]

    def next_number(self) -> int:
        """Return the latest completed commit number plus one, or 0 if there are no commits."""
        return _parse_commit_number(latest) + 1 if (latest := self.latest()) else 0

    @contextmanager
    def commit(self, commit_number: int | None = None) -> Iterator[str]:
        """Yield a new output path and mark it as committed if the block succeeds."""
        commit_number = self.next_number() if commit_number is None else commit_number
        commit_path = f"{self.path}/commit={commit_number:010d}-{uuid.uuid4().hex[:12]}"
        yield commit_path
        files.touch(self.spark, f"{commit_path}/{_COMMIT_MARKER}")

    def _write(
        self, df: DataFrame, commit_number: int | None, partition_by: Sequence[str] = ()
    ) -> None:
        self.schema = self.schema or df.schema
        if commit_number is None or not self.commits(commit_number):
            with self.commit(commit_number) as commit_path:
                df.write.options(**self._write_options).partitionBy(
                    *partition_by
                ).parquet(commit_path)

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths and self.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        if not paths:
            return empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.option("basePath", self.path).parquet(*paths).drop("commit")


class AppendTable(CommitDirectory):
    """An append-only table whose contents are the union of all its commits."""

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows. Streaming callers pass ``batch_id`` so that already committed batches are skipped."""
        self._write(df, batch_id, partition_by)

    def without_stored(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose ``keys`` are not yet in the table."""
        self.schema = self.schema or df.schema
        if not (commits := self.commits()):
            return df
        # Force a sort-merge join: Spark underestimates the size of a few columns read from compressed files,
        # and would collect all stored keys on the driver to broadcast them.
        existing_keys = self._read(commits).select(*keys).distinct().hint("merge")
        return df.join(existing_keys, list(keys), "anti").select(df.columns)

    def append_once(
        self,
        df: DataFrame,
        keys: Sequence[str],
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows idempotently, based on ``batch_id`` when streaming and on ``keys`` otherwise."""
        self.append(
            self.without_stored(df, keys) if batch_id is None else df,
            batch_id,
            partition_by,
        )

    def append_attempt(
        self, df: DataFrame, keys: Sequence[str], run_number: int
    ) -> None:
        """Append the rows of job run ``run_number``, excluding those written by its previous attempts."""
        self.schema = self.schema or df.schema
        existing_df = self._read(
            [
                commit
                for commit in self.commits()
                if _parse_commit_number(commit) >= run_number
            ]
        )
        with self.commit(run_number) as commit_path:
            df.join(existing_df, list(keys), "anti").select(df.columns).write.parquet(
                commit_path
            )

    def read(self, batch_ids: Sequence[int | None] = (None,)) -> DataFrame:
        """Read all rows, or only those of the given micro-batches."""
        return self._read(
            [commit for batch_id in batch_ids for commit in self.commits(batch_id)]
        )

    def read_latest(self, before: int) -> DataFrame:
        """Read the latest committed batch with an ID below ``before``."""
        latest = self.latest(before)
        return self._read([latest] if latest else [])

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the table as of the start of micro-batch ``batch_id``. The result is stable across retries."""
        return self.read_range(range(batch_id))

    def read_range(self, commit_numbers: range) -> DataFrame:
        """Read the commits whose numbers are in the given range."""
        return self._read(
            [
                commit
                for commit in self.commits()
                if _parse_commit_number(commit) in commit_numbers
            ]
        )


class LookupTable(AppendTable):
    """An append-only table optimized for lookups by ``key`` in long-running streams.

    Uses tiered compaction: each bucket of 100 commits is also written to the next tier as one commit sorted by key.
    A lookup opens at most 100 commits per tier, and skips compacted row groups that cannot contain its keys.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        bloom_options = {
            f"parquet.bloom.filter.enabled#{key}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        super().__init__(spark, path, schema, bloom_options)
        self._key = key

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows, compacting the previous bucket before writing the first commit of a new one."""
        commit_number = self.next_number() if batch_id is None else batch_id
        bucket, commits = self._last_hundred(before=commit_number)
        if commits and bucket < commit_number // 100:
            self._packs().append(
                self._read(commits).repartitionByRange(self._key), bucket
            )
        super().append(df.sortWithinPartitions(self._key), commit_number, partition_by)

    def read_before(self, batch_id: int) -> DataFrame:
        bucket, commits = self._last_hundred(before=batch_id)
        return (
            self._read(commits).union(self._packs().read_before(bucket))
            if bucket
            else self._read(commits)
        )

    def _packs(self) -> LookupTable:
        return LookupTable(self.spark, f"{self.path}_packs", self.schema, self._key)


class SnapshotTable(CommitDirectory):
    """A table in which each commit is a full snapshot that supersedes all earlier ones."""

    def replace(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._write(df, batch_id, partition_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the one at the start of micro-batch ``before`` (stable across retries)."""
        latest = self.latest(before)
        return self._read([latest] if latest else [])


class PendingRowBuffer:
    """Buffers streaming rows until their window closes. Only batches that evict rows rewrite the buffer."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._left = SnapshotTable(spark, f"{path}/left", schema)
        self._added = AppendTable(spark, f"{path}/added", schema)

    def read(self, before: int) -> DataFrame:
        """Read the buffer as of the start of micro-batch ``before``. The result is stable across retries."""
        first_batch_id = (
            _parse_commit_number(latest) + 1
            if (latest := self._left.latest(before))
            else 0
        )
        return self._left.read(before).union(
            self._added.read(range(first_batch_id, before))
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Add rows to the buffer."""
        self._added.append(df, batch_id)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Replace the buffer's contents with the given rows."""
        self._left.replace(df, batch_id)


class UpsertTable(CommitDirectory):
    """A keyed table partitioned by hour, in which a commit replaces only the affected partitions."""

    def _hours(self) -> dict[int, str]:
        commits = set(self.commits())
        partition_paths = files.glob(self.spark, f"{self.path}/commit=*/epoch_hour=*")
        return {
            int(path.rpartition("=")[2]): path
            for path in partition_paths
            if dirname(path) in commits
        }

    @scratch_scope()
    def upsert(
        self, df: DataFrame, epoch_hour: Column, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Upsert rows. ``merge`` must return one row per key, and each key must belong to a single ``epoch_hour``."""
        self.schema = self.schema or df.schema
        df = materialize(df)
        existing_df = self.read_hours_of(df, epoch_hour).select(df.columns)
        self._write(
            merge(existing_df.unionByName(df)).withColumn("epoch_hour", epoch_hour),
            None,
            ["epoch_hour"],
        )

    def read_hours_of(self, df: DataFrame, epoch_hour: Column) -> DataFrame:
        """Read the partitions for the hours present in ``df``. No other partitions are scanned."""
        affected_hours = df.agg(F.collect_set(epoch_hour)).first()[0]
        partitions = self._hours()
        return self._read(
            [partitions[hour] for hour in affected_hours if hour in partitions]
        ).drop("epoch_hour")

    def read(self, first_hour: int | None = None) -> DataFrame:
        """Read all rows, or only those from epoch hour ``first_hour`` onward."""
        paths = [
            path
            for hour, path in self._hours().items()
            if first_hour is None or hour >= first_hour
        ]
        return self._read(paths).drop("epoch_hour")


class KeyedTable(CommitDirectory):
    """A merge-on-read table with one row per key, in which a commit stores only the changed rows.

    The first commit in each range of ``COMMITS_PER_FOLD`` commit numbers is a full snapshot, so a read never opens
    more than that many commits.
    """

    COMMITS_PER_FOLD = 100

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        super().__init__(spark, path, f"{schema}, version bigint")
        self._keys = list(keys)

    def put(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows. Keys must be non-null and unique within ``df``."""
        commit_number = self.next_number() if batch_id is None else batch_id
        latest = self.latest(before=commit_number)
        if (
            latest
            and _parse_commit_number(latest) // self.COMMITS_PER_FOLD
            < commit_number // self.COMMITS_PER_FOLD
        ):
            df = df.unionByName(
                self.read(before=commit_number).join(df, self._keys, "anti")
            )
        self._write(
            df.withColumn("version", F.lit(commit_number).cast("long")), commit_number
        )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those at the start of batch ``before``, optionally semi-joined with ``only``."""
        commits = []
        if latest := self.latest(before):
            since_snapshot = self._commits_starting(
                f"{_parse_commit_number(latest) // self.COMMITS_PER_FOLD:08d}"
            )
            commits = [commit for commit in since_snapshot if commit <= latest]
        df = self._read(commits)
        if only is not None:
            df = df.join(only.distinct(), only.columns, "semi").select(df.columns)
        if len(commits) <= 1:
            return df.drop("version")
        latest_record = F.max_by(F.struct(*df.columns), "version").alias("newest")
        return (
            df.groupBy(*self._keys)
            .agg(latest_record)
            .select("newest.*")
            .drop("version")
        )
