"""Parse JSON metric store responses: labelled series with one ``[time, number]`` pair (instant) or many (range)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import parse_epoch_seconds
from tocsin.functions.documents import with_parsed_json
from tocsin.functions.labels import format_labels
from tocsin.functions.numbers import parse_number

BODY_SCHEMA = """
    data struct<result array<struct<metric map<string,string>, value array<string>, values array<array<string>>>>>
"""


def parse_responses(responses: DataFrame, kind: str | None = None) -> DataFrame:
    """Parse responses, optionally filtered by ``kind``, into a ``result`` array of series (null on failure)."""
    filtered = responses if kind is None else responses.filter(F.col("kind") == kind)
    return with_parsed_json(filtered, "body", BODY_SCHEMA).selectExpr(
        "* except (body, document)",
        "document.data.result",
        "if(document.data.result is null, body, null) as failed_body",
        """case when body is null then 'no_body'
                when document is null then 'unreadable_body'
                when document.data.result is null then 'no_result' end as reason""",
    )


def select_failed_responses(parsed: DataFrame) -> DataFrame:
    """Select the responses that have no ``result`` array, with the failure reason."""
    return parsed.filter("reason is not null").drop("result")


def _point(pair: Column | str) -> list[Column]:
    return [
        parse_epoch_seconds(F.get(pair, 0)).alias("ts"),
        parse_number(F.get(pair, 1)).alias("value"),
    ]


def extract_instant_readings(parsed: DataFrame) -> DataFrame:
    """Return one row per instant response, with the data point of its first series.

    ``outcome`` is 'failed', 'empty', 'no_value' or 'ok'.
    """
    readings = parsed.select(
        "response_id",
        "site",
        "metric_id",
        F.array_size("result").alias("series_count"),
        *_point(F.expr("get(result, 0).value")),
    )
    return readings.selectExpr(
        "*",
        """case when series_count is null then 'failed'
                when series_count = 0 then 'empty'
                when value is null then 'no_value'
                else 'ok' end as outcome""",
    )


def _explode_series(parsed: DataFrame) -> DataFrame:
    exploded = parsed.selectExpr(
        "* except (result)", "posexplode(result) as (series_index, item)"
    )
    return exploded.withColumn("series", format_labels("item.metric"))


def extract_instant_points(parsed: DataFrame) -> DataFrame:
    """Return one row per series in the instant responses. Unparseable timestamps and values are null."""
    return _explode_series(parsed).select(
        "response_id",
        "series_index",
        "site",
        "metric_id",
        "series",
        *_point("item.value"),
    )


def extract_range_points(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per point of each series in the range responses. Unparseable timestamps and values are null."""
    explode_expr = "posexplode(item.values) as (point_index, pair)"
    points = _explode_series(parsed).selectExpr(
        "* except (item)", "item.metric as labels", explode_expr
    )
    key_cols = ["response_id", "series_index", "point_index"]
    return points.select(
        *key_cols,
        "site",
        "metric_id",
        "series",
        *_point("pair"),
        "fetched_at",
        *extra_cols,
    )
