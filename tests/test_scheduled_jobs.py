"""Tests for scheduled jobs that incrementally process growing tables."""

import random
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward_fleet
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    ts_at,
    make_df,
    make_log_line,
    rows_of,
    to_sorted_tuples,
    unreadable,
)
from tocsin.operators.log_context import get_context_lines
from tocsin.plans import ingestion
from tocsin.plans.alert_handling import metric_anomaly_job, webhook_alert_job
from tocsin.plans.log_views import log_lookback_fetch
from tocsin.sources.tables import SCHEMAS, load, table_path

FAN_CHECK = {
    "metric_id": "fan",
    "threshold": 80.0,
    "severity": "info",
    "service": "racks",
    "description": "Fan speed",
}


def add_file(data_dir, table, rows, partition=""):
    """Add a Parquet file to a table and return its parent directory."""
    (directory := Path(table_path(data_dir, table), partition)).mkdir(
        parents=True, exist_ok=True
    )
    pq.write_table(
        make_arrow_table(table, rows), directory / f"{uuid.uuid4().hex}.parquet"
    )
    return directory


def write_tables_except(tmp_path, excluded_table, **tables):
    for table in SCHEMAS.keys() - {excluded_table}:
        add_file(f"{tmp_path}/data", table, tables.get(table, []))
    return f"{tmp_path}/data"


def make_reading(minute, value, site="s1"):
    return {"site": site, "metric_id": "fan", "ts": ts_at(60 * minute), "value": value}


@pytest.mark.parametrize(
    "job, table",
    [
        (ingestion.ingest_log_responses, "log_responses"),
        (ingestion.merge_log_archive, "log_responses"),
        (ingestion.ingest_instant_metrics, "metric_responses"),
        (ingestion.ingest_range_metrics, "metric_responses"),
        (ingestion.upsert_metric_history, "metric_responses"),
        (ingestion.ingest_alert_webhooks, "alert_webhooks"),
        (webhook_alert_job, "alert_webhooks"),
    ],
)
def test_incremental_run_reads_only_new_files_and_matches_full_run(
    spark, tmp_path, job, table
):
    tables = awkward_fleet.generate_tables()
    data_dir = write_tables_except(tmp_path, table, **tables)
    rows = list(tables[table])
    table_dir = add_file(data_dir, table, rows[::2])
    job(spark, data_dir, output=f"{tmp_path}/out")
    with unreadable(table_dir):
        add_file(data_dir, table, rows[1::2])
        incremental_rows = rows_of(job(spark, data_dir, output=f"{tmp_path}/out"))
    assert incremental_rows
    assert_same_rows(incremental_rows, rows_of(job(spark, data_dir)))


def test_late_reading_alerts_without_resending_incident(spark, tmp_path):
    data_dir = write_tables_except(
        tmp_path, "check_readings", metric_checks=[FAN_CHECK]
    )
    for minutes in (range(30, 70), [15, 29, 70, 75]):
        add_file(
            data_dir,
            "check_readings",
            [make_reading(minute, 90.0) for minute in minutes],
        )
        alerts_df = metric_anomaly_job(spark, data_dir, output=f"{tmp_path}/out")
    assert to_sorted_tuples(alerts_df, "ts") == [
        (ts_at(60 * minute),) for minute in (15, 30, 45, 60, 75)
    ]


def test_lookback_queries_prune_date_partitions(spark, tmp_path):
    # Offsets are relative to a base timestamp one hour before midnight.
    lines = {
        second: make_log_line(second, str(second), labels={"service": "api"})
        for second in (-86_400, 3599, 3600, 90_000)
    }
    data_dir = str(tmp_path)
    partition_dirs = [
        add_file(data_dir, "log_lines", [row], f"date={ts_at(second).date()}")
        for second, row in lines.items()
    ]
    alert = {"id": 1, "site": "s1", "service": "api", "ts": ts_at(3600)}
    with unreadable(partition_dirs[0], partition_dirs[3]):
        alerts_df = make_df(
            spark, "id int, site string, service string, ts timestamp", [alert]
        )
        context_df = get_context_lines(
            alerts_df, ["id"], load(spark, data_dir, "log_lines")
        )
        assert to_sorted_tuples(context_df, "place", "message") == [
            (1, "3600"),
            (2, "3599"),
        ]
        with unreadable(partition_dirs[2]):
            assert to_sorted_tuples(
                log_lookback_fetch(spark, data_dir, now=ts_at(3600)), "message"
            ) == [("3599",)]
