"""Tests for write amplification and compression in jobs that process the full log."""

import csv
import gzip
import random
import re
from itertools import pairwise

import pytest

from tests.support import make_log_line, write_tables
from tocsin.plans.catalogue import QUERIES


@pytest.mark.parametrize(
    "patterns",
    [
        None,
        {"is_fine": "ok"},
    ],
)
def test_full_log_csv_is_gzip_compressed(spark, tmp_path, patterns):
    data_dir = write_tables(tmp_path, log_lines=[make_log_line(0), make_log_line(1)])
    QUERIES["detailed_log_report_job"](
        spark, data_dir, output=f"{tmp_path}/report", patterns=patterns
    )
    parts = [
        gzip.decompress(file.read_bytes()).splitlines()
        for file in tmp_path.rglob("*.csv.gz")
    ]
    assert sum(len(part) - 1 for part in parts) == 2 and all(
        b"is_anomaly" in part[0] for part in parts
    )


@pytest.mark.parametrize(("limit", "slices"), [(5_000, 6), (500_000, 1)])
def test_csv_clusters_similar_lines_and_compresses_efficiently(
    spark, tmp_path, max_group_rows, limit, slices
):
    max_group_rows(limit)
    lines = [make_log_line(i / 2, container=f"app-{i % 3}") for i in range(6_000)]
    random.Random(0).shuffle(lines)
    QUERIES["detailed_log_report_job"](
        spark, write_tables(tmp_path, log_lines=lines), output=f"{tmp_path}/report"
    )
    gzip_parts = [file.read_bytes() for file in tmp_path.rglob("*.csv.gz")]
    csv_parts = [gzip.decompress(part) for part in gzip_parts]
    rows = [
        (row["container"], row["ts_ns"])
        for part in csv_parts
        for row in csv.DictReader(part.decode().splitlines())
    ]
    assert (
        len(rows) == len(lines)
        and sum(row > next_row for row, next_row in pairwise(rows)) < slices
    )
    assert sum(map(len, gzip_parts)) < 1.05 * sum(
        len(gzip.compress(part, compresslevel=6)) for part in csv_parts
    )
