"""Schemas, loaders and holdout folds for the input tables of a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm.training import Fold
from tocsin.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "benchmark": "item_id bigint, text string",
}

# Documents held out of training so that model accuracy can be evaluated.
LABELS_HOLDOUT_FOLD = Fold(remainder=0, modulus=5)
LANGUAGES_HOLDOUT_FOLD = Fold(remainder=1, modulus=3)


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def load_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Load one column of the labels table as ``(doc_id, label)``, excluding the holdout fold."""
    return LABELS_HOLDOUT_FOLD.others(load(spark, data_dir, "labels")).select(
        "doc_id", F.col(label_col).alias("label")
    )
