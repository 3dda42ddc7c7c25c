"""Pipeline that turns raw documents into the token ids of a training mixture.

Each stage takes a session, the previous stage's output, and the input table directory. All stages but the last return
complete rows with their columns unchanged, including extra columns, and return an empty table for empty input. No
stage truncates texts, regardless of length. Intermediate results are written to the shared checkpoint directory, so
losing an executor does not recompute earlier stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm.encoding import encode
from tocsin.llm.exact_copies import drop_exact_duplicates
from tocsin.llm.mixing import cyclic_weights, mix_sources
from tocsin.llm.near_copies import drop_near_duplicates
from tocsin.llm.pieces import PieceModel
from tocsin.llm.quality import fit_quality
from tocsin.llm.queries import QUALITY_THRESHOLD, SOURCE_WEIGHTS
from tocsin.llm.tables import load, load_training_labels
from tocsin.scratch import new_scratch_path, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality rows using a classifier trained on the labelled documents in ``sf_dir``.

    Only the text is scored, and null is treated as an empty string. If there are no labels, all rows are kept.
    """
    model = fit_quality(
        load(spark, sf_dir, "documents"), load_training_labels(spark, sf_dir, "quality")
    )
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the highest id. Null is treated as an empty string."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Rows with no words are always kept."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources, including null, to weights that cycle through 5, 2 and 1. Upsampled rows keep their id."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids`` and ``n_tokens``, overwriting those columns if present. Null yields no tokens."""
    return (
        docs.withColumn("ids", encode("text", PieceModel.load()))
        .withColumn("n_tokens", F.size("ids"))
        .drop("text")
    )


STAGES = [
    ("quality_filter", keep_good_quality),
    ("exact_dedup", keep_one_exact_copy),
    ("near_dedup", keep_one_near_copy),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode_texts),
]


@scratch_scope()
def _materialize_stage(
    stage: Stage, docs: DataFrame, sf_dir: str, folder: str
) -> DataFrame:
    """Run a stage, write its output to ``folder`` and read it back, cleaning up the stage's scratch tables."""
    result = stage(docs.sparkSession, docs, sf_dir)
    result.write.parquet(folder)
    return docs.sparkSession.read.schema(result.schema).parquet(folder)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final output remains in the checkpoint directory."""
    *upstream_stages, (last_name, last_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    output_path = new_scratch_path(spark, last_name)
    with scratch_scope():
        for name, stage in upstream_stages:
            docs = _materialize_stage(
                stage, docs, sf_dir, new_scratch_path(spark, name)
            )
        return _materialize_stage(last_stage, docs, sf_dir, output_path)
