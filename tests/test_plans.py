"""Tests for the physical plan properties that determine query scalability, and for behaviour on empty input."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import ts_at, make_log_line, to_sorted_tuples, write_tables
from tocsin.cli import build_parser, main
from tocsin.jobs import log_reports
from tocsin.plans.catalogue import QUERIES


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("log_issue_flags", 0),
        ("log_error_search", 0),
        ("parse_rca_replies", 0),
        ("severity_breakdown", 1),
        ("log_line_features", 1),
        ("log_forest_scores", 1),
        ("metric_detector_votes", 1),
        ("memory_disk_used_percent", 1),
    ],
)
def test_plan_has_expected_shuffle_count(spark, tiny_data, capsys, name, shuffles):
    assert (
        len(
            re.findall(
                r"\bExchange ", get_query_plan(QUERIES[name](spark, tiny_data), capsys)
            )
        )
        == shuffles
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_data, capsys):
    assert "GreaterThanOrEqual(ts_ns" in get_query_plan(
        QUERIES["log_lookback_fetch"](spark, tiny_data), capsys
    )
    assert "EqualTo(metric," in get_query_plan(
        QUERIES["http_error_rate"](spark, tiny_data), capsys
    )
    assert "message" not in get_query_plan(
        QUERIES["log_volume_rate"](spark, tiny_data), capsys
    )


def test_regex_is_not_pushed_below_prefilter(spark, tiny_data, capsys):
    plan = get_query_plan(QUERIES["exception_types"](spark, tiny_data), capsys)
    assert (
        "RLIKE" in plan and "RLIKE" not in plan.rpartition("Generate explode(array(")[2]
    )


def test_report_sections_aggregate_lines_before_joining(
    spark, awkward_data, capsys, monkeypatch
):
    plans = {}
    conf_key = "spark.sql.autoBroadcastJoinThreshold"

    def capture_plans(spark, output, tables, csv):
        plans.update(
            {
                name: get_query_plan(build_table(), capsys)
                for name, build_table in tables.items()
            }
        )
        return tables

    monkeypatch.setattr(log_reports, "_write_edition", capture_plans)
    spark.conf.set(conf_key, "-1")
    try:
        QUERIES["detailed_log_report_job"](spark, awkward_data)
    finally:
        spark.conf.unset(conf_key)
    del plans["anomalous_lines"]
    for plan in plans.values():
        nodes = re.findall(r"Exchange|partial_|FileScan.*ts_ns", plan)
        assert all(
            parent == "partial_"
            for parent, node in zip(nodes, nodes[1:])
            if node.startswith("FileScan")
        )
    assert sum(bool(re.search("FileScan.*ts_ns", plan)) for plan in plans.values()) >= 3


def test_top_n_applies_partial_limit_before_shuffle(spark, tiny_data, capsys):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_query_plan(QUERIES["container_log_tail"](spark, tiny_data), capsys),
    )


def test_every_query_has_documented_cli_command():
    help_text = build_parser().format_help()
    assert all(name in help_text and query.__doc__ for name, query in QUERIES.items())


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (
            [
                "log_error_search",
                "--matchers",
                "host",
                "=",
                "h2",
                "--matchers",
                "tier",
                "!~",
                "w.*",
                "--text",
                "c|d",
            ],
            ["c"],
        ),
        (
            [
                "log_lookback_fetch",
                "--host",
                "h1",
                "--now",
                ts_at(61).isoformat(),
                "--lookback-seconds",
                "30",
            ],
            ["b"],
        ),
    ],
)
def test_cli_options_are_passed_to_query(
    spark, tmp_path, monkeypatch, arguments, expected
):
    lines = [
        make_log_line(0, "a"),
        make_log_line(60, "b"),
        make_log_line(60, "c", host="h2"),
        make_log_line(60, "d", host="h2", labels={"tier": "web"}),
    ]
    monkeypatch.setattr("tocsin.cli.build_session", lambda name: spark)
    main(
        [
            arguments[0],
            write_tables(tmp_path / "data", log_lines=lines),
            *arguments[1:],
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/result"), "message") == [
        (message,) for message in expected
    ]
