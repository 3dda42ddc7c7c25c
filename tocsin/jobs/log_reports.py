"""Detailed and basic log reports. Each run writes a snapshot of all report tables that replaces the previous one."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import from_nanos
from tocsin.functions.issues import Patterns, apply_pattern_overrides
from tocsin.operators import report_sections as sections
from tocsin.operators.isolation import CONTAMINATION
from tocsin.operators.log_anomalies import score_reports, score_responses
from tocsin.operators.log_lines import REPORT_KEYS
from tocsin.scratch import materialize, scratch_scope
from tocsin.sinks.csv import write_csv
from tocsin.sinks.tables import CommitDirectory, write_in_parallel
from tocsin.sources.log_responses import (
    flatten_responses,
    select_rejected_entries,
    select_valid_lines,
)

SCORED_LINES_CSV = "scored_lines_csv"

# This sort order compresses well because adjacent lines share their labels and timestamp prefixes.
_LINE_SORT_COLUMNS = ("container", "ts_ns")

TableFactory = Callable[[], DataFrame]


def get_latest_report_dir(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest committed report in ``output``."""
    report_dir = CommitDirectory(spark, output).latest()
    if report_dir is None:
        raise FileNotFoundError(f"no report has been written to {output}")
    return report_dir


def _write_edition(
    spark: SparkSession,
    output: str,
    tables: Mapping[str, TableFactory],
    csv: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Compute and write all tables in parallel, and return DataFrames backed by the written files.

    The ``csv`` is gzipped because it would otherwise be many times larger than the log itself.
    """
    written_tables = {}

    def write_table(name: str) -> None:
        df = tables[name]()
        df.write.parquet(f"{report_dir}/{name}")
        written_tables[name] = spark.read.schema(df.schema).parquet(
            f"{report_dir}/{name}"
        )

    with CommitDirectory(spark, output).commit() as report_dir:
        csv_writes = (
            []
            if csv is None
            else [
                partial(write_csv, csv, f"{report_dir}/{SCORED_LINES_CSV}", gzip=True)
            ]
        )
        write_in_parallel(
            spark, *csv_writes, *(partial(write_table, name) for name in tables)
        )
    return written_tables


@scratch_scope()
def write_detailed_report(
    lines: DataFrame,
    output: str,
    contamination: float = CONTAMINATION,
    edits: Patterns | None = None,
) -> dict[str, DataFrame]:
    """Write a report for each host and hour in a log table, and return the written tables by name.

    Lines are scored once, so the header, sections and full CSV have consistent anomaly flags. A report without
    anomalies has only a header; sections are filtered after aggregation to avoid a line-level join.
    ``edits`` adds or overrides issue patterns, and the ``pattern_edits`` table summarizes the effect.
    """
    patterns = apply_pattern_overrides(lines.sparkSession, edits or {})
    projected = lines.select(
        "host",
        "container",
        "source",
        "compose_service",
        "ts_ns",
        "message",
        "message_length",
    )
    scored = score_reports(
        projected, contamination, patterns, all_flags=True, order=_LINE_SORT_COLUMNS
    )
    scored = materialize(scored, compression="zstd")
    line_counts = materialize(sections.aggregate_line_counts(scored, patterns))
    unfiltered_sections = {
        "severity_breakdown": lambda: sections.severity_breakdown(line_counts),
        "network_failures": lambda: sections.network_failures(line_counts),
        "exceptions": lambda: sections.rank_containers_by_exceptions(line_counts),
        "top_repeated_errors": lambda: sections.top_repeated_errors(scored),
        "failing_endpoints": lambda: sections.failing_endpoints(scored),
        "exception_types": lambda: sections.exception_types(scored),
        "bursts": lambda: sections.get_top_bursts(scored),
    }

    def filter_to_anomalous_reports(build_section: TableFactory) -> DataFrame:
        return build_section().join(
            line_counts.filter("is_anomaly"), REPORT_KEYS, "semi"
        )

    tables = {
        name: partial(filter_to_anomalous_reports, factory)
        for name, factory in unfiltered_sections.items()
    } | {
        "header": lambda: sections.build_report_header(line_counts),
        "pattern_hits": lambda: sections.pattern_hits(line_counts, patterns),
        "anomalies_by_container": lambda: sections.anomalies_by_container(scored),
        "anomalous_lines": lambda: sections.build_anomaly_listing(scored),
    }
    if edits:
        tables["pattern_edits"] = lambda: sections.summarize_pattern_edits(
            scored, edits
        )
    return _write_edition(
        lines.sparkSession,
        output,
        tables,
        csv=scored.withColumn("ts", from_nanos("ts_ns")),
    )


@scratch_scope()
def write_basic_report(
    responses: DataFrame,
    output: str,
    contamination: float = CONTAMINATION,
    csv_output: str | None = None,
) -> dict[str, DataFrame]:
    """Write a report for each log store response, and return the written tables by name.

    Failed responses are recorded in ``rejected`` and do not fail the job. If ``csv_output`` is set, all scored lines
    are also committed there as the latest CSV snapshot.
    """
    entries = flatten_responses(responses)
    scored = score_responses(select_valid_lines(entries), contamination)
    scored = materialize(
        scored.withColumn(
            "status", F.when(F.col("is_anomaly"), "❌ Anomaly").otherwise("✅ Normal")
        )
    )
    anomalies = scored.filter("is_anomaly")
    header = scored.groupBy("response_id").agg(
        F.min(F.struct("ts_ns", "host"))["host"].alias("host"),
        F.count("*").alias("total_lines"),
        F.count_distinct("container").alias("containers"),
        F.count_if(~F.col("is_anomaly")).alias("normal_lines"),
        F.count_if("is_anomaly").alias("anomalies"),
    )
    if csv_output is not None:
        with CommitDirectory(responses.sparkSession, csv_output).commit() as csv_dir:
            write_csv(scored, csv_dir)
    per_container = anomalies.groupBy("response_id", "container")
    tables = {
        "header": lambda: header,
        "anomalous_lines": lambda: anomalies.select(
            "response_id", "ts", "container", "source", "message"
        ),
        "anomalies_by_container": lambda: per_container.agg(
            F.count("*").alias("anomaly_count")
        ),
        "scored_lines": lambda: scored,
        "rejected": lambda: select_rejected_entries(entries),
    }
    return _write_edition(responses.sparkSession, output, tables)
