"""Intermediate tables materialized in the cluster's shared checkpoint directory.

These tables truncate lineage, survive executor loss, and expose their on-disk size to the planner. Data that is
highly repetitive or later exploded is much larger in memory, so joins on it need a hint to prevent a broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tocsin.files import ManagedDirectory

_scope_folders: ContextVar[list[ManagedDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)
_scope_file_count: ContextVar[int | None] = ContextVar("scratch_files", default=None)

# Below this row count, opening a file costs more than reading it.
_MIN_ROWS_PER_FILE = 1000
_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tocsin-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    scratch_dir = ManagedDirectory(spark, get_checkpoint_dir(spark))
    if (scope_dirs := _scope_folders.get()) is not None:
        scope_dirs.append(scratch_dir)
    return f"{scratch_dir.path}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created inside the block. Also works as a decorator.

    Directories created outside a scope are retained, like checkpoints, because a lazy result may still read them.
    """
    scope_dirs: list[ManagedDirectory] = []
    token = _scope_folders.set(scope_dirs)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for scratch_dir in scope_dirs:
            scratch_dir.remove()


@contextmanager
def files_sized_for(rows: DataFrame) -> Iterator[None]:
    """Avoid small files in tables materialized inside the block, using ``rows`` to estimate their row count.

    Only applies when adaptive partition coalescing is disabled; otherwise Spark handles this itself.
    """
    spark, num_files = rows.sparkSession, None
    if any(spark.conf.get(setting) != "true" for setting in _COALESCE_SETTINGS):
        parallelism = spark.sparkContext.defaultParallelism
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        if (
            parallelism < shuffle_partitions
            and rows.count() < shuffle_partitions * _MIN_ROWS_PER_FILE
        ):
            num_files = parallelism
    token = _scope_file_count.set(num_files)
    try:
        yield
    finally:
        _scope_file_count.reset(token)


def materialize(
    rows: DataFrame,
    spark: SparkSession | None = None,
    *,
    keep_order: bool = False,
    compression: str | None = None,
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, using the ``spark`` session if provided.

    ``compression`` overrides the session's Parquet codec.
    """
    if (num_files := _scope_file_count.get()) and not keep_order:
        rows = rows.repartition(num_files)
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "scratch")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across writes in the block, then unpersist. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
