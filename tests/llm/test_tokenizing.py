"""Tests for encoding, decoding and token counts, checked against sentencepiece and exhaustive search."""

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import rows_of
from tocsin.llm.encoding import (
    ViterbiWindow,
    decode,
    decode_block,
    encode,
    encode_block,
)
from tocsin.llm.pieces import DEFAULT_MODEL, PieceModel
from tocsin.llm.token_counts import count_block, count_tokens, build_prefix_trie

SERIALIZED_MODEL = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_proto=SERIALIZED_MODEL)

# Synthetic unigram vocabulary. Pieces overlap so that early segmentation choices depend on later symbols.
UNIGRAM_SCORES = {
    piece: -random.Random(piece).randint(1000, 9000) / 1024
    for piece in [
        " ",
        "a",
        "b",
        "ab",
        "ba",
        "aa",
        "bab",
        "abab",
        " a",
        " ab",
        "a b",
        "aaaaa",
    ]
}


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def unigram():
    proto = ModelProto.FromString(SERIALIZED_MODEL)
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    del proto.pieces[sum(piece.type != piece.NORMAL for piece in proto.pieces) :]
    for piece, score in UNIGRAM_SCORES.items():
        proto.pieces.add(piece=piece.replace(" ", "▁"), score=score)
    return PieceModel(proto.SerializeToString())


@cache
def best_score(text):
    prefixes = filter(text.startswith, UNIGRAM_SCORES)
    return max(
        (UNIGRAM_SCORES[piece] + best_score(text[len(piece) :]) for piece in prefixes),
        default=0,
    )


@given(
    st.lists(
        st.text("ab the-=.\n\0 12ет語😀", max_size=120) | st.text(max_size=20),
        min_size=1,
        max_size=8,
    )
)
@settings(deadline=None, max_examples=60)
def test_bpe_ids_and_counts_match_sentencepiece(model, texts):
    texts = [text.replace("▁", " ") for text in texts]
    ids = encode_block(model, pa.array(texts))
    expected = REFERENCE_TOKENIZER.encode(texts)
    assert ids.to_pylist() == expected
    assert count_block(model, pa.array(texts)).to_pylist() == [
        len(expected_ids) for expected_ids in expected
    ]
    assert decode_block(model, ids).to_pylist() == texts


@given(st.text("aaabb ", min_size=1, max_size=150))
@settings(deadline=None, max_examples=60)
def test_unigram_encoding_finds_optimal_segmentation(unigram, text):
    ids = encode_block(unigram, pa.array([text]))[0].as_py()
    pieces = [unigram.spellings[token_id].as_py().decode() for token_id in ids]
    assert "".join(pieces) == f" {text}"
    assert sum(UNIGRAM_SCORES[piece] for piece in pieces) == best_score(f" {text}")
    assert count_block(unigram, pa.array([text])).to_pylist() == [len(ids)]


def test_batch_encoding_matches_per_text_encoding(model, unigram):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aaabb -=\nте", k=rng.randrange(200))) for _ in range(400)
    ] + ["ab" * 3000]
    per_text_ids = [
        encode_block(unigram, pa.array([text]))[0].as_py() for text in texts
    ]
    for piece_model, expected in [
        (model, REFERENCE_TOKENIZER.encode(texts)),
        (unigram, per_text_ids),
    ]:
        assert encode_block(piece_model, pa.array(texts)).to_pylist() == expected
        assert count_block(piece_model, pa.array(texts)).to_pylist() == [
            len(ids) for ids in expected
        ]


def test_viterbi_window_commits_ids_incrementally_and_stays_bounded(model):
    text = " " + generate_text(200, 0).replace(" ", "").replace(".", "")
    window, committed = ViterbiWindow(model, 1), []
    for start in range(0, len(text), 8):
        window.read(
            np.array([[ord(character)] for character in text[start : start + 8]])
        )
        committed += window.commit()[2][::-1].tolist()
        window.retain(np.array([True]))
        assert len(window) <= 3 * model.lengths.max()
    expected = REFERENCE_TOKENIZER.encode(text[1:])
    assert (
        committed == expected[: len(committed)] and len(committed) > len(expected) - 20
    )


def test_trie_has_one_node_per_distinct_prefix():
    trie, levels, terminals = build_prefix_trie(pa.array(["tea", "ten", "te", "a"]))
    assert np.diff(levels).tolist() == [1, 2, 1, 2]
    assert "".join(map(chr, trie.symbol[terminals])) == "anea"


def test_edge_case_rows_round_trip_in_spark(spark, model):
    texts = [
        None,
        "",
        "  ",
        "a▁b",
        "<s> twice",
        "<s> twice",
        "x" * 100_000,
        generate_text(500, 1) * 200,
    ]
    docs = make_documents_df(spark, [(None, text) for text in texts], clashing=True)
    encoded_df = docs.withColumns(
        {"ids": encode("text", model), "count": count_tokens("text", model)}
    )
    rows = rows_of(
        encoded_df.withColumn("back", decode("ids", model)).withColumn(
            "ids", F.size("ids")
        )
    )
    assert len(rows) == len(texts)
    assert all(
        row["back"] == (row["text"] or "") and row["count"] == row["ids"]
        for row in rows
    )
    assert [row["count"] for row in rows if not row["text"]] == [0, 0]
    assert_extra_columns_preserved(rows, "ids", "count")
    assert (
        rows_of(
            make_documents_df(spark, []).select(
                decode(encode("text", model), model), count_tokens("text", model)
            )
        )
        == []
    )


def test_decode_handles_null_special_and_invalid_ids(model):
    word_ids = REFERENCE_TOKENIZER.encode("word")
    id_lists = pa.array(
        [None, [], [1, *word_ids, None, 2], [-1, 99_999], [model.byte_ids[0xC3]]],
        pa.list_(pa.int32()),
    )
    assert decode_block(model, id_lists).to_pylist() == ["", "", "word", "��", "�"]


def test_rejects_model_with_lossy_normalization():
    proto = ModelProto.FromString(SERIALIZED_MODEL)
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError, match="keep text as it is"):
        PieceModel(proto.SerializeToString())
