"""Strict parsing of JSON strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.evaluation import with_pushdown_barrier

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
    "timeZone": "UTC",
}


def with_parsed_json(
    df: DataFrame, json_col: str, schema: str, output_col: str = "document"
) -> DataFrame:
    """Parse ``json_col`` into the struct ``output_col``; null unless it is exactly one JSON object matching ``schema``.

    On its own, ``from_json`` returns partial results for truncated input and ignores anything after the first
    value. To prevent that, the input is parsed as a single-element array inside an envelope that ends with the input's
    length, so truncation, type mismatches and trailing content all invalidate it. Missing and extra keys are allowed.
    """
    envelope = F.expr(
        f"""concat('{{"items":[', {json_col}, '],"length":', octet_length({json_col}), '}}')"""
    )
    parsed = F.from_json(
        envelope,
        f"items array<struct<{schema}>>, length int, error string",
        _STRICT_JSON_OPTIONS,
    )
    is_valid = f"_envelope.error is null and _envelope.length = octet_length({json_col}) and size(_envelope.items) = 1"
    df = with_pushdown_barrier(df, "_envelope", parsed)
    return df.withColumn(
        output_col, F.expr(f"if({is_valid}, get(_envelope.items, 0), null)")
    ).drop("_envelope")
