"""Tests for streaming ingestion of raw JSON."""

import json
import uuid
from datetime import datetime
from pathlib import Path

from tests import awkward_fleet
from tests.support import (
    assert_same_rows,
    select_keys,
    rows_of,
    run_named_sql,
    to_sorted_tuples,
    write_tables,
)
from tocsin.plans import live
from tocsin.sinks.tables import AppendTable
from tocsin.streaming.feeds import RawFeed
from tocsin.streaming.intake import RAW_TABLES

# Synthetic malformed lines that no real producer would write.
MALFORMED_LINES = [
    '{"response_id": 7, "delivery_id": 7, "body": "cut o',
    "[]",
    '{"body": "{}"}',
]


def test_raw_ingestion_matches_batch_across_restart_and_feeds_downstream_jobs(
    spark, no_data, tmp_path
):
    tables = awkward_fleet.generate_tables()
    paths = {"inbox": f"{tmp_path}/inbox", "output": f"{tmp_path}/out"}
    received_rows = {table: [] for table in RAW_TABLES}
    for is_last_run in (False, True):
        for table in RAW_TABLES:
            feed, rows = (
                RawFeed(spark, paths["inbox"], table),
                tables[table][:: -1 if is_last_run else 2],
            )
            json_lines = [json.dumps(row, default=datetime.isoformat) for row in rows]
            (Path(feed.path) / f"{uuid.uuid4().hex}.jsonl").write_text(
                "\n".join([*MALFORMED_LINES, "", *json_lines])
            )
            received_rows[table] += rows
            if is_last_run:
                feed.close()
        audit_df = live.stream_raw_intake_job(spark, no_data, **paths)

    data_dir = write_tables(
        tmp_path / "once", **{table: tables[table] for table in RAW_TABLES}
    )
    expected_unique, expected_with_duplicates = (
        run_named_sql("stream_raw_intake_job", path)
        for path in (data_dir, write_tables(tmp_path / "all", **received_rows))
    )
    assert_same_rows(
        rows_of(audit_df.drop("copies")),
        select_keys(expected_unique, *audit_df.drop("copies").columns),
    )
    assert_same_rows(
        rows_of(audit_df, "feed", "body_id", "copies"),
        select_keys(expected_with_duplicates, "feed", "body_id", "copies"),
    )

    def read_output_feed(table):
        return spark.read.parquet(
            f"{tmp_path}/out/feeds/{table}", recursiveFileLookup=True
        )

    assert_same_rows(
        rows_of(read_output_feed("firing_alerts")),
        run_named_sql("ingest_alert_webhooks", data_dir),
    )
    valid_readings = [
        row
        for row in run_named_sql("ingest_instant_metrics", data_dir)
        if row["outcome"] == "ok" and row["ts"]
    ]
    assert_same_rows(rows_of(read_output_feed("check_readings")), valid_readings)
    for feed_name in ("logs", "metrics", "webhooks"):
        failed_df = (
            AppendTable(spark, f"{tmp_path}/out/quarantine/{feed_name}")
            .read()
            .filter("failed")
        )
        failed_ids = [
            (row["body_id"],)
            for row in expected_unique
            if row["feed"] == feed_name and row["outcome"] == "failed"
        ]
        assert to_sorted_tuples(
            failed_df.filter("body_id is not null"), "body_id"
        ) == sorted(failed_ids)
        assert to_sorted_tuples(
            failed_df.filter("body_id is null"), "raw_text"
        ) == sorted((text,) for text in MALFORMED_LINES * 2)

    lines = run_named_sql("ingest_log_responses", data_dir)
    volume_df = live.stream_log_volume_rate(
        spark, no_data, inbox=f"{tmp_path}/out/feeds", output=f"{tmp_path}/volume"
    )
    fetch_times = {
        row["response_id"]: row["fetched_at"] for row in tables["log_responses"]
    }
    on_time_lines = [
        row
        for row in lines
        if (fetch_times[row["response_id"]] - row["ts"]).total_seconds() <= 600
    ]
    assert on_time_lines and sum(
        row["line_count"] for row in rows_of(volume_df)
    ) == 5 * len(on_time_lines)
