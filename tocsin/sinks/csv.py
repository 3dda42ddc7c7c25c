"""Read and write RFC 4180-style CSV, preserving commas, quotes, line breaks and empty strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "DEFAULT_COMPRESSION"}


def write_csv(rows: DataFrame, path: str, gzip: bool = False) -> None:
    """Write ``rows`` to a directory of CSV files, each with a header. Set ``gzip`` to write ``.csv.gz`` files."""
    rows.write.options(**_CSV_OPTIONS, **(_GZIP_OPTIONS if gzip else {})).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read CSV files written by ``write_csv``, replacing nulls in string columns with empty strings."""
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine="true")
        .csv(path, schema)
        .fillna("")
    )
