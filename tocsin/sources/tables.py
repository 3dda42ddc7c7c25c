"""Input tables and their explicit schemas. Schema inference is never used."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin import files
from tocsin.functions.evaluation import empty_df

SCHEMAS = {
    "log_lines": (
        "ts_ns bigint, site string, host string, container_name string, source string, compose_service string, "
        "labels map<string,string>, message string, received_at timestamp"
    ),
    "log_responses": "response_id bigint, host string, fetched_at timestamp, lookback_s int, body string",
    "container_states": "host string, container_name string, observed_at timestamp, status string",
    "run_states": "host string, saved_at timestamp, body string",
    "check_readings": "site string, metric_id string, ts timestamp, value double",
    "metric_samples": "site string, metric string, labels map<string,string>, ts timestamp, value double",
    "metric_responses": (
        "response_id bigint, site string, metric_id string, kind string, fetched_at timestamp, body string"
    ),
    "alert_webhooks": "delivery_id bigint, site string, endpoint string, received_at timestamp, body string",
    "model_replies": "reply_id bigint, delivery_id bigint, alert_index int, http_status int, reply_text string",
    "metric_checks": (
        "metric_id string, expr string, threshold double, severity string, service string, description string"
    ),
    "rca_rules": "metric_id string, root_cause string, fix string",
    "service_owners": "service string, owners array<string>",
}

# Small, manually maintained reference tables. Their size is independent of fleet size.
CATALOGUE_TABLES = ("metric_checks", "rca_rules", "service_owners")

# Tables that are missing in a new installation. They are treated as empty until they exist.
OPTIONAL_TABLES = ("run_states", "container_states", "model_replies")


def table_path(data_dir: str, table: str) -> str:
    """Return the table's path under ``data_dir``, either a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table. Catalogue tables are read from ``<table>.json`` (an array of objects) if it exists."""
    reader = spark.read.schema(SCHEMAS[table])
    if table in CATALOGUE_TABLES and files.exists(
        spark, json_path := f"{data_dir}/{table}.json"
    ):
        return reader.json(json_path, multiLine=True, mode="FAILFAST")
    if table in OPTIONAL_TABLES and not files.exists(
        spark, table_path(data_dir, table)
    ):
        return empty_df(spark, SCHEMAS[table])
    return reader.parquet(table_path(data_dir, table))


def read_settings(spark: SparkSession, path: str) -> object:
    """Parse a JSON settings file, returning None if it is empty."""
    content = spark.read.text(path, wholetext=True).first()
    return content and json.loads(content.value)


def read_response_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one response per JSON file, using the path hash as its ID and the modification time as ``fetched_at``."""
    raw_df = spark.read.text(
        input_dir, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return raw_df.select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )


def repartition_small_scan(df: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a scan across all cores if it would use at most half of them, ahead of expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_col)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def compute_equal_periods(
    df: DataFrame, ts_col: str, num_periods: int
) -> tuple[int, int]:
    """Split the range of ``ts_col`` into equal periods and return the start time and period length in microseconds."""
    if num_periods < 1:
        raise ValueError(f"a table can't be cut into {num_periods} parts")
    min_us, max_us = df.selectExpr(
        f"nvl(unix_micros(min({ts_col})), 0)", f"nvl(unix_micros(max({ts_col})), 0)"
    ).first()
    return min_us, (max_us - min_us) // num_periods + 1
