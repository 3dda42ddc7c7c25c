import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import to_sorted_tuples
from tocsin.llm import addresses
from tocsin.llm.addresses import AddressedTable
from tocsin.llm.arrays import SortedHashMap, union_sets, slice_by_weight
from tocsin.llm.groups import SaltedGroups, connected_components
from tocsin.llm.texts import to_byte_buffer, tokenize_words, parts

texts_strategy = st.lists(
    st.text("ab\0é語 \t\n\v\xa0", max_size=40), min_size=1, max_size=6
)


def reference_connected_components(pairs):
    """Map each node to the smallest node in its component by relabelling components as they merge."""
    roots = {node: node for pair in pairs for node in pair}
    for pair in pairs:
        low, high = sorted(roots[node] for node in pair)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


@given(texts_strategy)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_and_hashes_match_only_for_equal_words(texts):
    data, offsets = to_byte_buffer(pa.array(["skipped", *texts])[1:])
    tokens = tokenize_words(data, offsets)
    words = [
        str(data[start:end], "utf-8") for start, end in zip(tokens.starts, tokens.ends)
    ]
    words_by_text = [
        words[start:stop] for start, stop in zip(tokens.offsets, tokens.offsets[1:])
    ]
    assert words_by_text == [re.findall(r"[^ \t-\r]+", text) for text in texts]
    assert (
        len(set(words))
        == len(set(tokens.hashes))
        == len(set(zip(words, tokens.hashes)))
    )


@given(st.text("ab é語😀", max_size=80))
@settings(deadline=None)
def test_long_text_splits_into_bounded_chunks_on_character_boundaries(text):
    chunks = [chunk[0].as_py() for chunk in parts(pa.array([text]), 9)]
    assert "".join(chunks) == text and all(len(chunk.encode()) <= 9 for chunk in chunks)


def test_slices_respect_weight_limit_and_cover_all_items():
    assert list(slice_by_weight(np.array([2, 3, 9, 0, 1, 5]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


@given(st.sets(st.integers(-(2**63), 2**63 - 1)), st.lists(st.integers(-50, 50)))
@settings(deadline=None)
def test_sorted_hash_map_matches_dict_lookups(keys, other_keys):
    expected = {key: i for i, key in enumerate(keys)}
    hash_map = SortedHashMap(np.fromiter(expected, np.int64), np.arange(len(keys)), -1)
    lookup_keys = [*keys, *other_keys]
    assert hash_map.get(np.array(lookup_keys, np.int64)).tolist() == [
        expected.get(key, -1) for key in lookup_keys
    ]


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), min_size=1))
@settings(deadline=None)
def test_union_sets_uses_smallest_member_as_root(pairs):
    roots = np.arange(30)
    union_sets(roots, *np.array(pairs).T)
    assert roots.tolist() == [
        reference_connected_components(pairs).get(node, node) for node in range(30)
    ]


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(100), 24)
    pairs = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(200, 400))]
    edges = spark.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], "node long, root long"
    )
    expected = sorted(
        (node, root)
        for node, root in reference_connected_components(pairs).items()
        if node != root
    )
    assert to_sorted_tuples(connected_components(edges)) == expected


def test_skewed_group_uses_salted_join_to_its_aggregates(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, -1, id) as key")
    joined_df = SaltedGroups(df, ["key"], "id").repeated(least=F.min("id"))
    assert to_sorted_tuples(joined_df, "id", "members", "least") == [
        (i, 1000, 0) for i in range(0, 3000, 3)
    ]
    assert re.search(
        r"Join \[key#\d+L, salt#",
        joined_df._jdf.queryExecution().sparkPlan().toString(),
    )


def test_addresses_are_unique_for_rows_derived_from_same_source_row(spark, tmp_path):
    spark.range(0, 10, 1, 3).write.parquet(str(tmp_path / "a b"))
    source_df = spark.read.parquet(str(tmp_path / "a b"))
    filtered_df = source_df.filter("id > 0")
    exploded_df = source_df.withColumn("twin", F.explode(F.lit([1, 1])))
    assert set(source_df.inputFiles()) <= set(
        AddressedTable.of(filtered_df).rows.inputFiles()
    )
    assert [
        AddressedTable.of(df).select().distinct().count()
        for df in (filtered_df, exploded_df)
    ] == [9, 20]


@pytest.mark.parametrize("arrow_opens_folder", [True, False])
def test_annotations_are_attached_to_matching_rows(
    spark, monkeypatch, arrow_opens_folder
):
    if not arrow_opens_folder:
        monkeypatch.setattr(addresses, "_arrow_sees", lambda uri: False)
    table = AddressedTable.of(spark.range(0, 300_000, 1, 2))
    annotations_df = (
        table.select("id")
        .filter("id % 70001 = 0")
        .selectExpr("row", "array(id) as own")
    )
    result_df = table.annotate(
        annotations_df, lambda annotation: {"own": annotation["own"][0]}
    )
    assert to_sorted_tuples(result_df.dropna()) == [
        (i, i) for i in range(0, 300_000, 70_001)
    ]
    assert result_df.count() == 300_000
    assert (
        result_df.dropna()
        ._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == arrow_opens_folder
    )


def test_missing_annotation_files_raise_instead_of_returning_empty_result(
    spark, monkeypatch
):
    def write_manifest_with_missing_partition(uri):
        pq.write_table(pa.table({"name": [f"shelf={1 << 20}"]}), f"{uri}/_manifest")

    monkeypatch.setattr(
        addresses, "_write_manifest", write_manifest_with_missing_partition
    )
    table = AddressedTable.of(spark.range(0, 3, 1, 1))
    with pytest.raises(PythonException, match="FileNotFoundError"):
        table.without(table.select().limit(0)).collect()
