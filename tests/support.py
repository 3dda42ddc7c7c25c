"""Test helpers for building small tables and comparing results."""

import math
import os
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.functions.clock import epoch_nanos
from tocsin.plans.sql import build_statement
from tocsin.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 3, 11, 23, 0, tzinfo=timezone.utc)


def ts_at(seconds):
    """Return the timestamp ``seconds`` after ``START_TIME``, the base time for all test data."""
    return START_TIME + timedelta(seconds=seconds)


def nanos_at(seconds):
    return epoch_nanos(ts_at(seconds))


def make_log_line(
    seconds, message="ok", container="app", host="h1", delay=1, **overrides
):
    """Build a ``log_lines`` row received ``delay`` seconds after its event time."""
    row = {
        "ts_ns": nanos_at(seconds),
        "site": "s1",
        "host": host,
        "container_name": container,
        "message": message,
    }
    return {**row, "received_at": ts_at(seconds + delay), **overrides}


def make_arrow_table(table_or_ddl, rows):
    """Build an Arrow table from dicts, using an input table's schema or a DDL string. Missing keys become null."""
    return pa.Table.from_pylist(
        list(rows),
        to_arrow_schema(StructType.fromDDL(SCHEMAS.get(table_or_ddl, table_or_ddl))),
    )


def make_df(spark, table_or_ddl, rows):
    """Build a DataFrame using the named input table's schema or a DDL string."""
    return spark.createDataFrame(make_arrow_table(table_or_ddl, rows))


def write_tables(data_dir, **tables):
    """Write the given rows to a data directory, creating all other input tables empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), table_path(data_dir, table)
        )
    return str(data_dir)


def write_feed_file(feed, rows):
    """Atomically add a Parquet file to a feed. The file stays hidden until it is fully written."""
    temp_path = Path(feed.path) / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(feed.table, rows), temp_path)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))


@contextmanager
def unreadable(*folders):
    """Temporarily corrupt the Parquet files in ``folders`` so reads fail, preserving names, sizes and mtimes."""

    def overwrite(path, content):
        original_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    original_contents = {
        path: path.read_bytes()
        for folder in folders
        for path in folder.rglob("*.parquet")
    }
    assert original_contents
    for path, content in original_contents.items():
        overwrite(path, bytes(len(content)))
    yield
    for path, content in original_contents.items():
        overwrite(path, content)


def _to_python_rows(table):
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, table.column_names).to_pylist()


def rows_of(df, *columns):
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return _to_python_rows((df.select(*columns) if columns else df).toArrow())


def _sort_key(values):
    return [
        f"{value + 0.0:.5e}" if isinstance(value, float) else str(value)
        for value in values
    ]


def to_sorted_tuples(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, with nulls first."""
    values = [tuple(row.values()) for row in rows_of(df, *columns)]
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def run_sql(sql, data_dir):
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'"
            )
        return _to_python_rows(connection.sql(sql).to_arrow_table())


def run_named_sql(name, data_dir):
    """Run one of the library's named SQL statements and return its rows."""
    return run_sql(build_statement(name), data_dir)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that both lists contain the same rows in any order, comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but expected {len(expected)}"
    if not actual:
        return
    assert set(actual[0]) == set(expected[0])
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(actual[0], key=lambda name: name in float_columns)
    sorted_rows = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for left, right in zip(*sorted_rows):
        assert all(
            map(_values_match, left, right)
        ), f"got {dict(zip(columns, left))}, but expected {dict(zip(columns, right))}"


def select_keys(rows, *keys):
    """Project each row onto the given keys."""
    return [{key: row[key] for key in keys} for row in rows]
