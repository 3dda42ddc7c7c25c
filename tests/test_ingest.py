import json

from tests.support import (
    assert_same_rows,
    ts_at,
    make_df,
    nanos_at,
    rows_of,
    run_named_sql,
    to_sorted_tuples,
)
from tocsin.jobs import ingest
from tocsin.plans import ingestion
from tocsin.sinks.tables import AppendTable, SnapshotTable, UpsertTable
from tocsin.sources.tables import load


def make_log_response_body(values, status="success"):
    return json.dumps(
        {
            "status": status,
            "data": {"result": [{"stream": {"host": "h1"}, "values": values}]},
        }
    )


def test_invalid_records_are_quarantined_with_reason_and_rerun_is_idempotent(
    spark, tmp_path
):
    # Synthetic, intentionally malformed responses.
    entries = [
        ["-1", "x"],
        [str(nanos_at(0)), " kept\n"],
        ["9" * 20, "x"],
        ["١٢", "x"],
        ["12\n", "x"],
        ["5", None],
        None,
        [str(nanos_at(3600)), ""],
    ]
    bodies = [
        make_log_response_body(entries),
        None,
        make_log_response_body(entries)[:-1],
        make_log_response_body(entries, "error"),
        make_log_response_body("no list"),
        make_log_response_body([]),
    ]
    responses_df = make_df(
        spark,
        "log_responses",
        [{"response_id": n, "body": body} for n, body in enumerate(bodies)],
    )
    for _ in range(2):
        lines_df = ingest.store_log_responses(responses_df, str(tmp_path)).read()

    assert to_sorted_tuples(lines_df, "entry_index", "container", "message") == [
        (1, "unknown", "kept"),
        (7, "unknown", ""),
    ]
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("lines/*/date=*")
    ) == ["date=2025-03-11", "date=2025-03-12"]
    assert to_sorted_tuples(
        AppendTable(spark, f"{tmp_path}/quarantine").read(),
        "response_id",
        "entry_index",
        "reason",
    ) == [
        *[(0, index, "bad_time") for index in (0, 2, 3, 4)],
        (0, 5, "no_line"),
        (0, 6, "bad_time"),
        (1, None, "no_body"),
        (2, None, "unreadable_body"),
        (3, None, "unsuccessful"),
        (4, None, "unreadable_body"),
    ]


def test_reads_json_directory_as_table(spark, tmp_path):
    (tmp_path / "one.json").write_text(
        json.dumps(
            json.loads(make_log_response_body([["1", "a"], ["2", "b"]])), indent=2
        )
    )
    (tmp_path / "two.json").write_text(make_log_response_body([["3", "c"]]))
    (tmp_path / "notes.txt").write_text("not a response")
    lines = rows_of(
        ingestion.ingest_log_responses(spark, str(tmp_path), json_files=True)
    )
    assert sorted(row["message"] for row in lines) == ["a", "b", "c"]
    assert len({row["response_id"] for row in lines}) == 2


def test_instant_responses_are_routed_to_readings_or_quarantine(
    spark, awkward_data, tmp_path
):
    outcomes = rows_of(
        ingestion.ingest_instant_metrics(spark, awkward_data, output=str(tmp_path))
    )
    for table, outcome in [("readings", "ok"), ("quarantine", "failed")]:
        expected = sorted(
            (row["response_id"],) for row in outcomes if row["outcome"] == outcome
        )
        assert (
            expected
            and to_sorted_tuples(
                AppendTable(spark, f"{tmp_path}/{table}").read(), "response_id"
            )
            == expected
        )


def test_each_delivery_is_recorded_with_alert_count(spark, tmp_path):
    firing = {"status": "firing"}
    deliveries = [
        ("grafana", json.dumps(firing)),
        ("alertmanager", json.dumps(firing)),
        ("grafana", json.dumps({**firing, "alerts": []})),
        (
            "alertmanager",
            json.dumps({"alerts": [{"status": "resolved"}, None, firing, firing]}),
        ),
        ("grafana", json.dumps({**firing, "alerts": "none"})),
        ("elsewhere", json.dumps(firing)),
    ]
    rows = [
        {"delivery_id": n, "endpoint": endpoint, "body": body}
        for n, (endpoint, body) in enumerate(deliveries)
    ]
    alerts_df = ingest.store_webhooks(
        make_df(spark, "alert_webhooks", rows * 2), str(tmp_path)
    ).read()

    assert to_sorted_tuples(alerts_df, "delivery_id", "alert_index", "metric_id") == [
        (0, 0, "grafana_alert"),
        (3, 2, "alert"),
        (3, 3, "alert"),
    ]
    queued_counts = to_sorted_tuples(
        AppendTable(spark, f"{tmp_path}/deliveries").read(),
        "delivery_id",
        "alerts_queued",
    )
    assert queued_counts == list(enumerate([1, 0, 0, 2, 0, 0]))
    quarantine_df = AppendTable(spark, f"{tmp_path}/quarantine").read()
    assert to_sorted_tuples(quarantine_df, "delivery_id", "reason") == [
        (4, "unreadable_body"),
        (5, "unknown_endpoint"),
    ]


def test_hosts_with_corrupt_state_are_reported(spark, awkward_data, tmp_path):
    ingestion.load_run_states(spark, awkward_data, output=str(tmp_path))
    corrupt_df = SnapshotTable(spark, f"{tmp_path}/corrupt_states").read()
    assert to_sorted_tuples(corrupt_df, "host", "reason") == [
        ("h2", "unreadable_body"),
        ("h3", "no_body"),
    ]


def make_out_of_order_duplicate_batches(df, split_ts):
    newer_df = df.filter(df.fetched_at >= split_ts)
    older_df = df.filter(df.fetched_at < split_ts)
    return [newer_df, older_df, older_df]


def test_archive_merge_is_independent_of_load_order(spark, awkward_data, tmp_path):
    archive = UpsertTable(spark, str(tmp_path))
    for responses_df in make_out_of_order_duplicate_batches(
        load(spark, awkward_data, "log_responses"), ts_at(3000)
    ):
        ingest.merge_into_archive(responses_df, archive)
    assert_same_rows(
        rows_of(archive.read()), run_named_sql("merge_log_archive", awkward_data)
    )


def test_late_stale_response_does_not_overwrite_correction(
    spark, awkward_data, tmp_path
):
    history = UpsertTable(spark, str(tmp_path))
    for responses_df in make_out_of_order_duplicate_batches(
        load(spark, awkward_data, "metric_responses"), ts_at(600)
    ):
        ingest.merge_into_history(responses_df, history)
    merged_df = history.read().drop("series_index", "point_index")
    assert_same_rows(
        rows_of(merged_df), run_named_sql("upsert_metric_history", awkward_data)
    )
