"""Exact deduplication using Golomb-coded fingerprints.

1. Each partition (sender) sorts its texts' short fingerprints and sends each range, Golomb-coded, to its owner.
2. Each owner replies with a bitmap of the fingerprints that it also received from another partition.
3. Only these candidates, plus those repeated within a partition, are shuffled and compared byte by byte.

A unique text costs about three bytes of shuffle and stays in its partition. The algorithm follows
Sanders, Schlag and Müller, "Communication Efficient Algorithms for Fundamental Big Data Problems".
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm import golomb
from tocsin.llm.addresses import AddressedTable
from tocsin.llm.groups import SaltedGroups
from tocsin.llm.texts import to_list_array
from tocsin.scratch import materialize

_ROWS_PER_SENDER = 500_000
_ROWS_PER_OWNER = 4_000_000

_MESSAGE_SCHEMA = "sender bigint, owner bigint, code binary, sent_rows array<bigint>, local_repeats array<bigint>"
_REPLY_SCHEMA = "sender bigint, owner bigint, bitmap array<tinyint>"


def mark_exact_duplicates(docs: DataFrame, *, spare_bits: int = 10) -> DataFrame:
    """Mark exact duplicates by adding ``group_size``, a ``kept`` flag and ``keep_id``, the id of the group's kept row.

    Rows are grouped by their full ``text``, with null treated as empty. The row with the highest ``doc_id`` is kept.
    Null ids rank lowest, and exactly one row is kept on a tie. Other columns pass through unless they share a name
    with an added column. One in ``2 ** spare_bits`` unique texts is a false positive that gets compared in full.
    Texts may have any length, and an empty input gives an empty result.
    """
    table = AddressedTable.of(docs)
    return table.annotate(
        _find_verified_duplicates(table, spare_bits),
        lambda annotation: {
            "keep_id": F.coalesce(annotation["keep_id"], "doc_id"),
            "group_size": F.coalesce(annotation["group_size"], F.lit(1)),
            "kept": F.coalesce(annotation["kept"], F.lit(True)),
        },
    )


def drop_exact_duplicates(docs: DataFrame, *, spare_bits: int = 10) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` marks as kept, with all columns unchanged."""
    table = AddressedTable.of(docs)
    return table.without(
        _find_verified_duplicates(table, spare_bits).filter("not kept")
    )


def _find_verified_duplicates(table: AddressedTable, spare_bits: int) -> DataFrame:
    """Return ``(row, keep_id, group_size, kept)`` for every row whose text occurs more than once."""
    content = F.coalesce("text", F.lit("")).cast("binary").alias("content")
    candidates = find_duplicate_candidates(
        table.select(F.xxhash64(content).alias("hash")), spare_bits
    )
    candidate_texts = materialize(table.noted(candidates, "doc_id", content))
    duplicates = SaltedGroups(candidate_texts, ["content"], "row").repeated(
        keeper=F.max(F.struct("doc_id", "row"))
    )
    return duplicates.selectExpr(
        "row",
        "keeper.doc_id as keep_id",
        "members as group_size",
        "row = keeper.row as kept",
    )


def find_duplicate_candidates(hashes: DataFrame, spare_bits: int) -> DataFrame:
    """Given ``(row, hash)``, return every ``row`` with a duplicate hash, plus a few fingerprint collisions."""
    num_rows = hashes.count()
    num_owners = max(
        num_rows // _ROWS_PER_OWNER + 1,
        hashes.sparkSession.sparkContext.defaultParallelism,
    )
    span = (num_rows // num_owners + 1) << spare_bits
    fingerprints = hashes.select(
        "row", F.pmod("hash", F.lit(num_owners * span)).alias("fingerprint")
    )
    messages = materialize(
        fingerprints.mapInArrow(
            partial(_encode_partition_fingerprints, span), _MESSAGE_SCHEMA
        )
    )
    replies = (
        messages.select("sender", "owner", "code")
        .groupBy("owner")
        .applyInArrow(_build_duplicate_bitmaps, _REPLY_SCHEMA)
    )
    flagged_rows = "filter(sent_rows, (sent, place) -> getbit(bitmap[int(place div 8)], place % 8) = 1)"
    joined = messages.join(replies, ["sender", "owner"], "left")
    return joined.selectExpr(
        f"explode(array_union(local_repeats, {flagged_rows})) as row"
    )


def _encode_partition_fingerprints(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer a partition's fingerprints and encode them as messages. A very large partition acts as several senders."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= _ROWS_PER_SENDER:
            yield _build_sender_messages(span, pa.concat_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _build_sender_messages(span, pa.concat_batches(buffer))


def _build_sender_messages(span: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Build one sender's message for each owner: the Golomb-coded fingerprints and the rows they map back to."""
    rows, fingerprints = (
        column.to_numpy() for column in batch.sort_by("fingerprint").columns
    )
    distinct, first_indices, counts = np.unique(
        fingerprints, return_index=True, return_counts=True
    )
    is_duplicate = np.repeat(counts > 1, counts)
    owners = np.unique(distinct // span)
    range_limits = np.append(owners, owners[-1] + 1) * span
    owner_offsets = np.searchsorted(distinct, range_limits)
    return pa.record_batch(
        {
            "sender": np.full(len(owners), rows.min()),
            "owner": owners,
            "code": [
                golomb.encode(values)
                for values in np.split(distinct % span, owner_offsets[1:-1])
            ],
            "sent_rows": to_list_array(rows[first_indices], owner_offsets),
            "local_repeats": to_list_array(
                rows[is_duplicate],
                np.searchsorted(fingerprints[is_duplicate], range_limits),
            ),
        }
    )


def _build_duplicate_bitmaps(messages: pa.Table) -> pa.Table:
    """Build one owner's bitmap of duplicate fingerprints for each sender. Senders with no duplicates are omitted."""
    received = [golomb.decode(encoded) for encoded in messages["code"].to_pylist()]
    merged = np.sort(np.concatenate(received))
    duplicates = np.append(merged[1:][merged[1:] == merged[:-1]], merged[-1] + 1)
    masks = [
        duplicates[np.searchsorted(duplicates, fingerprints)] == fingerprints
        for fingerprints in received
    ]
    bitmaps = pa.array(
        [np.packbits(mask, bitorder="little").view(np.int8) for mask in masks]
    )
    return (
        messages.select(["sender", "owner"])
        .append_column("bitmap", bitmaps)
        .filter([mask.any() for mask in masks])
    )
