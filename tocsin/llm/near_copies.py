"""Near-duplicate detection and clustering with a Jaccard similarity self-join on word n-grams.

Texts with identical n-gram sets are merged first. :mod:`tocsin.llm.chosen_path` then generates candidate groups, and
:mod:`tocsin.llm.set_comparison` verifies them against their actual n-grams, so there are no false positives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.addresses import AddressedTable
from tocsin.llm.arrays import lengths_to_offsets
from tocsin.llm.chosen_path import NUM_MINHASHES, ChosenPath, compute_minhashes
from tocsin.llm.groups import SaltedGroups
from tocsin.llm.set_comparison import (
    SetComparison,
    build_ngram_sets,
    with_component_roots,
)
from tocsin.llm.texts import to_list_array, map_text_blocks
from tocsin.scratch import files_sized_for, materialize

_FINGERPRINT_SCHEMA = (
    "struct<digest: binary, size: int, tokens: array<int>, sketch: binary>"
)


def jaccard_join(
    docs: DataFrame, search: ChosenPath = ChosenPath(), *, words: int = 5
) -> DataFrame:
    """Link rows whose full texts meet the Jaccard similarity threshold on word n-grams of length ``words``.

    Adds ``links``, the number of other rows each row is linked to, including exact duplicates. Each connected
    component forms a cluster: ``class_size`` is its row count, ``class_id`` is its minimum ``doc_id``, and ``kept``
    flags the row with that id.

    Words are split on ASCII whitespace and compared without normalisation. A text shorter than ``words`` is a single
    n-gram, and null or blank texts are never linked. Null ids sort last, and only one row is kept when ids tie.
    Texts may have any length, and empty input gives empty output. Other columns pass through, unless their names
    collide with the four added columns.
    """
    table = AddressedTable.of(docs)
    return table.annotate(
        _find_linked_rows(table, search, words, SetComparison.all_links),
        lambda annotation: {
            "class_id": F.coalesce(annotation["class_id"], "doc_id"),
            "class_size": F.coalesce(annotation["class_size"], F.lit(1)),
            "links": F.coalesce(annotation["links"], F.lit(0)),
            "kept": F.coalesce(annotation["kept"], F.lit(True)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame, search: ChosenPath = ChosenPath(), *, words: int = 5
) -> DataFrame:
    """Return the rows that :func:`jaccard_join` marks as kept, unchanged. This doesn't require finding every link."""
    table = AddressedTable.of(docs)
    return table.without(
        _find_linked_rows(table, search, words, SetComparison.connecting_links).filter(
            "not kept"
        )
    )


def _find_linked_rows(
    table: AddressedTable,
    search: ChosenPath,
    words: int,
    find_links: Callable[[SetComparison], DataFrame],
) -> DataFrame:
    """Return the cluster and link count of each row with at least one link."""
    fingerprints = table.select(
        "doc_id",
        map_text_blocks(
            partial(_compute_fingerprints, words), _FINGERPRINT_SCHEMA, "text"
        ).alias("summary"),
    )
    fingerprints = materialize(
        fingerprints.select("row", "doc_id", "summary.*")
    ).filter("size > 0")
    by_digest = SaltedGroups(fingerprints, ["digest"], "row")
    first_row = F.min(F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row"))
    with files_sized_for(fingerprints):
        sets = materialize(
            by_digest.summarize(
                set_id=F.min("row"),
                copies=F.count("*"),
                size=F.min("size"),
                first=first_row,
            )
        )
        candidates = materialize(
            search.candidate_groups(AddressedTable(fingerprints, "row"), sets)
        )
        links = find_links(
            SetComparison(table, sets, candidates, search.threshold, words)
        )
        linked = sets.join(
            links.groupBy("set_id").agg(F.sum("links").alias("others")),
            "set_id",
            "left",
        )
        linked = with_component_roots(
            linked.withColumn("links", F.expr("nvl(others, 0) + copies - 1")).filter(
                "links > 0"
            ),
            links,
        )
        linked = materialize(
            linked.select(
                "set_id", "root", "digest", "salts", "copies", "first", "links"
            )
        )
    clusters = SaltedGroups(linked, ["root"], "set_id").with_summary(
        keeper=F.min("first"), class_size=F.sum("copies")
    )
    output_exprs = [
        "keeper.doc_id as class_id",
        "class_size",
        "links",
        "row = keeper.row as kept",
    ]
    return by_digest.join(clusters).selectExpr("row", *output_exprs)


def _compute_fingerprints(words: int, texts: pa.Array) -> pa.Array:
    sets = build_ngram_sets(texts, words)
    sizes = np.array([len(grams) for grams in sets], np.int32)
    padded_sets = [grams if len(grams) else np.zeros(1, np.uint64) for grams in sets]
    tokens, sketches = compute_minhashes(
        np.concatenate(padded_sets), lengths_to_offsets(np.maximum(sizes, 1))
    )
    fields = {
        "digest": [xxhash.xxh3_128_digest(grams) for grams in sets],
        "size": sizes,
        "tokens": to_list_array(
            tokens.ravel(), np.arange(len(sets) + 1) * NUM_MINHASHES
        ),
        "sketch": [sketch.tobytes() for sketch in sketches],
    }
    return pa.record_batch(fields).to_struct_array()
