from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    replace_random_words,
    junk,
    generate_text,
)
from tests.support import make_df, rows_of
from tocsin.llm.encoding import decode
from tocsin.llm.pieces import PieceModel
from tocsin.llm.tables import SCHEMAS
from tocsin.scratch import materialize
from tocsin.sources.tables import table_path

CLEAN_TEXTS = {doc_id: generate_text(12, doc_id) for doc_id in range(100, 196)}


def write_corpus(spark, data_dir, rows, labels):
    make_documents_df(spark, rows).write.parquet(table_path(data_dir, "documents"))
    make_df(spark, SCHEMAS["labels"], labels).write.parquet(
        table_path(data_dir, "labels")
    )
    return str(data_dir)


def test_pipeline_filters_deduplicates_mixes_and_encodes(spark, tmp_path):
    texts = CLEAN_TEXTS | {
        doc_id: CLEAN_TEXTS[100 + doc_id % 3] for doc_id in range(40)
    }
    texts |= {
        200 + i: replace_random_words(CLEAN_TEXTS[110 + i % 5], 1, i) for i in range(20)
    }
    texts |= {doc_id: junk(doc_id) for doc_id in range(300, 390)}
    rows = [(doc_id, text, "aa", "abc"[doc_id % 3]) for doc_id, text in texts.items()]
    data_dir = write_corpus(
        spark,
        tmp_path,
        rows,
        [{"doc_id": doc_id, "quality": int(doc_id < 300)} for doc_id in texts],
    )
    result = rows_of(
        corpus_pipeline.run(spark, data_dir).withColumn(
            "text", decode("ids", PieceModel.load())
        )
    )
    assert all(row["text"] == CLEAN_TEXTS[row["doc_id"]] for row in result)
    assert Counter(row["source"] for row in result) == {"a": 60, "b": 24, "c": 12}


@pytest.mark.parametrize(
    "rows, counts",
    [
        ([], [0] * 5),
        (
            [
                (None, None),
                (1, ""),
                (2, "a b"),
                (2, "a b"),
                (None, "a  b"),
                (3, generate_text(500, 0) * 50),
            ],
            [6, 4, 3, 3, 3],
        ),
    ],
    ids=["empty", "odd"],
)
def test_every_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, tmp_path, rows, counts
):
    data_dir = write_corpus(spark, tmp_path, [], [])
    docs = make_documents_df(spark, rows, clashing=True)
    for (_, stage), expected_count in zip(corpus_pipeline.STAGES, counts, strict=True):
        assert docs.columns == make_documents_df(spark, [], clashing=True).columns
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.count() == expected_count
    assert_extra_columns_preserved(rows_of(docs.drop("ids")), "ids")
