from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import rows_of
from tocsin.llm import golomb
from tocsin.llm.exact_copies import (
    drop_exact_duplicates,
    find_duplicate_candidates,
    mark_exact_duplicates,
)

LONG_TEXT = generate_text(100, 0) * 300
ROWS = [
    *(
        (doc_id, "hot" if doc_id % 3 == 0 else generate_text(1, doc_id % 170))
        for doc_id in range(300)
    ),
    *[(400, None), (401, ""), (402, " "), (403, "Hot"), (404, "hot ")],
    *[(405, LONG_TEXT), (406, LONG_TEXT), (407, LONG_TEXT + "!")],
    *[
        (408, "twin"),
        (408, "twin"),
        (408, "same id"),
        (None, "twin"),
        (None, "nameless"),
        (None, "nameless"),
    ],
]


@given(st.sets(st.integers(0, 2**40), max_size=200))
@settings(deadline=None)
def test_golomb_codes_round_trip(numbers):
    assert golomb.decode(
        golomb.encode(np.array(sorted(numbers), np.int64))
    ).tolist() == sorted(numbers)


def test_golomb_encoded_size_is_close_to_entropy():
    numbers = np.unique(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(numbers)) / len(numbers) < 10 + 1.7


def test_candidates_include_all_duplicates_with_few_false_positives(spark):
    hashes = spark.range(0, 20_000, 1, 5).selectExpr(
        "id as row", "xxhash64(if(id % 500 < 2, id % 7, id + 9)) as hash"
    )
    candidates = [row["row"] for row in rows_of(find_duplicate_candidates(hashes, 10))]
    duplicates = {i for i in range(20_000) if i % 500 < 2}
    assert (
        duplicates <= set(candidates)
        and len(set(candidates)) == len(candidates) < len(duplicates) + 60
    )


@pytest.mark.parametrize("spare_bits", [0, 10])
def test_groups_by_exact_text_despite_fingerprint_collisions(spark, spare_bits):
    rows = rows_of(
        mark_exact_duplicates(
            make_documents_df(spark, ROWS, clashing=True).repartition(5),
            spare_bits=spare_bits,
        )
    )
    groups = defaultdict(list)
    for row in rows:
        groups[row["text"] or ""].append(row)
    for group in groups.values():
        expected_keep_id = max(
            (row["doc_id"] for row in group if row["doc_id"] is not None), default=None
        )
        assert {(row["keep_id"], row["group_size"]) for row in group} == {
            (expected_keep_id, len(group))
        }
        assert [row["doc_id"] for row in group if row["kept"]] == [expected_keep_id]
    assert len(rows) == len(ROWS)
    assert_extra_columns_preserved(rows, "kept")


def test_deduplication_preserves_columns_and_does_not_shuffle_text(spark):
    docs = make_documents_df(spark, ROWS, clashing=True)
    deduplicated_df = drop_exact_duplicates(docs)
    assert (
        "Exchange hashpartitioning"
        not in deduplicated_df._jdf.queryExecution().executedPlan().toString()
    )
    rows = rows_of(deduplicated_df)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row["text"] or "" for row in rows) == sorted(
        {text or "" for _, text in ROWS}
    )
    assert_extra_columns_preserved(rows)


def test_empty_table_has_no_duplicates(spark):
    assert rows_of(mark_exact_duplicates(make_documents_df(spark, []))) == []
