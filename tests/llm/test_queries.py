"""Tests that run the named queries against the stored tables."""

import runpy
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, rows_of
from tocsin.llm import queries
from tocsin.llm.tables import SCHEMAS, load_training_labels
from tocsin.sources.tables import table_path


def read_column_by_doc_id(data_dir, table, column):
    return {
        row["doc_id"]: row[column]
        for row in pq.read_table(table_path(data_dir, table)).to_pylist()
    }


def remainder(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_copy_groups, queries.EXACT_COPY_GROUPS_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.embedding_clusters, queries.EMBEDDING_CLUSTERS_SQL),
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
    ],
    ids=[
        "exact_copy_groups",
        "nearest_embeddings",
        "embedding_clusters",
        "benchmark_overlap",
    ],
)
def test_query_matches_reference_sql(spark, small_data, query, sql):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(small_data, table)}'"
            )
        assert_same_rows(
            rows_of(query(spark, small_data)),
            connection.sql(sql).to_arrow_table().to_pylist(),
        )


@pytest.mark.parametrize(
    "query, label, threshold",
    [(queries.quality_scores, "quality", 0.3), (queries.toxicity_scores, "toxic", 0.5)],
)
def test_classifiers_beat_majority_baseline_on_held_out_documents(
    spark, small_data, query, label, threshold
):
    rows = rows_of(query(spark, small_data))
    labels = read_column_by_doc_id(small_data, "labels", label)
    assert sorted(row["doc_id"] for row in rows) == sorted(
        read_column_by_doc_id(small_data, "documents", "text")
    )
    assert all(row["held_out"] == (remainder(row["doc_id"], 5) == 0) for row in rows)
    assert all(row["predicted"] == (row["score"] >= threshold) for row in rows)
    held_out_pairs = [
        (row["predicted"], labels[row["doc_id"]])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    y_pred, y_true = np.array(held_out_pairs).T
    assert np.mean(y_pred != y_true) < min(y_true.mean(), 1 - y_true.mean()) / 2


def test_training_labels_exclude_held_out_documents(spark, small_data):
    train_ids = {
        row["doc_id"]
        for row in rows_of(load_training_labels(spark, small_data, "toxic"))
    }
    assert train_ids == {
        doc_id
        for doc_id in read_column_by_doc_id(small_data, "labels", "toxic")
        if remainder(doc_id, 5)
    }


def test_language_predictions_are_accurate_on_held_out_documents(spark, small_data):
    rows = rows_of(queries.language_predictions(spark, small_data))
    languages = read_column_by_doc_id(small_data, "documents", "lang")
    assert len(rows) == len(languages) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(row["held_out"] == (remainder(row["doc_id"], 3) == 1) for row in rows)
    assert (
        np.mean(
            [
                row["lang_pred"] == languages[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.97
    )


def test_every_document_round_trips_and_matches_token_count(spark, tiny_data):
    encoded = rows_of(queries.sentencepiece_ids(spark, tiny_data))
    token_counts = {
        row["doc_id"]: row["n_tokens"]
        for row in rows_of(queries.token_counts(spark, tiny_data))
    }
    assert {
        row["doc_id"]: len(row["ids"]) for row in encoded if row["round_trip"]
    } == token_counts


def test_small_sources_are_within_tolerance_of_targets(spark, small_data):
    sources = (
        queries.source_mix(spark, small_data)
        .groupBy("source", "source_size", "target")
        .sum("taken")
        .collect()
    )
    assert sum(source.target for source in sources) == pytest.approx(
        sum(source.source_size for source in sources)
    )
    assert all(
        source["sum(taken)"] == pytest.approx(source.target, rel=0.05)
        for source in sources
    )


def test_cli_writes_query_result(spark, tiny_data, tmp_path, monkeypatch):
    monkeypatch.setattr("tocsin.cli.build_session", lambda name: spark)
    monkeypatch.setattr(
        "sys.argv",
        ["llm", "texts_without_repeats", tiny_data, "--result", f"{tmp_path}/result"],
    )
    runpy.run_module("tocsin.llm")
    rows = pq.read_table(f"{tmp_path}/result").to_pylist()
    original_sizes = {
        doc_id: len(text.encode())
        for doc_id, text in read_column_by_doc_id(
            tiny_data, "documents", "text"
        ).items()
    }
    assert {
        row["doc_id"]: len(row["text"].encode()) + row["removed_bytes"] for row in rows
    } == original_sizes
    assert any(row["removed_sentences"] for row in rows)
