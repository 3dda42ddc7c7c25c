from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, ts_at, make_df, rows_of, to_sorted_tuples
from tocsin.files import ManagedDirectory
from tocsin.scratch import (
    files_sized_for,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tocsin.sinks.csv import read_csv, write_csv
from tocsin.sinks.tables import (
    AppendTable,
    KeyedTable,
    LookupTable,
    SnapshotTable,
    UpsertTable,
    write_in_parallel,
)


class SimulatedCrash(Exception):
    pass


def simulate_crash_before_commit(table, df):
    """Leave uncommitted files behind, as if a job crashed after writing its data but before committing."""
    with pytest.raises(SimulatedCrash), table.commit() as commit_dir:
        df.write.parquet(commit_dir)
        raise SimulatedCrash


def test_append_once_adds_only_new_keys(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append_once(spark.range(3), ["id"])
    simulate_crash_before_commit(table, spark.range(5))
    table.append_once(spark.range(5), ["id"])
    assert to_sorted_tuples(AppendTable(spark, str(tmp_path)).read()) == [
        (n,) for n in range(5)
    ]


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    assert table.read().columns == ["id"] and table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.append(spark.range(1), batch_id)
    assert table.read().count() == 2


def test_snapshot_remains_readable_until_next_commit(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(spark.range(1), batch_id=3)
    simulate_crash_before_commit(table, spark.range(9))
    assert table.read().count() == 1
    table.replace(spark.range(2), batch_id=10)
    assert [table.read(before).count() for before in (3, 10, None)] == [0, 1, 2]


def test_finds_previous_snapshot_across_batch_id_gaps(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    for batch_id in (7, 99, 123_456):
        table.replace(spark.range(batch_id, batch_id + 1), batch_id=batch_id)
    assert [
        table.read(before).first().id for before in (8, 99, 100, 123_456, 123_460)
    ] == [7, 7, 99, 99, 123_456]


def test_upsert_rewrites_only_affected_hour_partitions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path))
    for updates_df in (spark.range(0, 25), spark.range(20, 30), spark.range(0)):
        table.upsert(updates_df, F.expr("id div 10"), lambda df: df.distinct())
    assert to_sorted_tuples(table.read()) == [(n,) for n in range(30)]
    assert [
        partition_dir.name
        for partition_dir in tmp_path.glob("commit=0000000001-*/epoch_hour=*")
    ] == ["epoch_hour=2"]


def test_read_raises_without_schema_or_data(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        SnapshotTable(spark, str(tmp_path)).read()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    messages = [
        "a,b",
        'say "hi"',
        "two\nlines",
        "cr\r\nlf",
        "lone\rcr",
        "back\\slash\\",
        " padded ",
        "",
        "#hash",
        "🎉",
    ]
    df = make_df(
        spark,
        "message string, ts timestamp",
        [{"message": message, "ts": ts_at(0.000001)} for message in messages],
    )
    write_csv(df, f"{tmp_path}/csv")
    assert_same_rows(
        rows_of(read_csv(spark, f"{tmp_path}/csv", df.schema)), rows_of(df)
    )


def test_scratch_scope_removes_only_its_tables_including_parallel_writes(spark):
    outer_df = materialize(spark.range(1))
    scoped_files = []
    with scratch_scope():
        write_in_parallel(
            spark, lambda: scoped_files.extend(materialize(spark.range(1)).inputFiles())
        )
    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )
    assert outer_df.count() == 1


def test_removing_managed_directory_preserves_siblings(spark, tmp_path):
    (tmp_path / "precious").touch()
    ManagedDirectory(spark, str(tmp_path)).remove()
    assert [path.name for path in tmp_path.iterdir()] == ["precious"]


def test_local_session_falls_back_to_temp_checkpoint_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_checkpoint_dir(session) == get_checkpoint_dir(session) == checkpoint_dirs[1]
    )
    assert Path(checkpoint_dirs[1]).is_dir()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///c/"}
            )
        )
        == "hdfs:///c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_writes_deltas_with_periodic_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key int, value int", ["key"])
    for batch_id, keys in [
        (0, [1, 2, 3]),
        (98, [1]),
        (98, [2]),
        (99, [4]),
        (130, [2]),
        (131, [1]),
    ]:
        table.put(
            make_df(
                spark,
                "key int, value int",
                [{"key": key, "value": batch_id} for key in keys],
            ),
            batch_id,
        )
    assert [
        spark.read.parquet(commit_dir).count() for commit_dir in table.commits()
    ] == [3, 1, 1, 4, 1]
    assert to_sorted_tuples(table.read()) == [(1, 131), (2, 130), (3, 0), (4, 99)]
    assert to_sorted_tuples(table.read(before=130)) == [
        (1, 98),
        (2, 0),
        (3, 0),
        (4, 99),
    ]


def test_small_scratch_tables_limit_file_count_without_aqe_coalescing(spark):
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", str(3 * parallelism))
    df = session.range(0, 1000, 1, 3 * parallelism)
    with files_sized_for(df):
        compacted_df = materialize(df)
        ordered_df = materialize(df, keep_order=True)
    assert (
        compacted_df.count() == 1000 and len(compacted_df.inputFiles()) == parallelism
    )
    assert (
        len(ordered_df.inputFiles())
        == len(materialize(df).inputFiles())
        == 3 * parallelism
    )


def test_lookup_reads_compacted_commits_and_compaction_is_idempotent(spark, tmp_path):
    table = LookupTable(spark, f"{tmp_path}/ids", "id bigint", "id")
    batch_ids = [0, 1, 99, 100, 350, 10_000, 10_100]
    assert table.read_before(0).isEmpty()
    for batch_id in batch_ids:
        for _ in range(2):
            table.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    for before in (1, 100, 101, 350, 10_000, 10_100, 10_101):
        assert to_sorted_tuples(table.read_before(before)) == [
            (batch_id,) for batch_id in batch_ids if batch_id < before
        ]
    scanned_dirs = {
        Path(file).parent for file in table.read_before(10_101).inputFiles()
    }
    assert sorted(commit_dir.parent.name for commit_dir in scanned_dirs) == [
        "ids",
        "ids_packs",
        "ids_packs_packs",
    ]
