"""Exact Jaccard comparison of n-gram sets within candidate groups.

Each set is assigned to one bounded-size bucket, or cell, with other sets from its group. Two cells that share a group
form a tile, which is compared in a single task, so each pair is counted once no matter how many groups contain it.
A task emits only each set's link count and a spanning forest, never the pairs themselves.

Sets in a large group are first compared with a pivot and bucketed into bands by their distance from it. Jaccard
distance satisfies the triangle inequality, so two bands near the pivot are fully linked, and two bands far apart have
no links. These link counts follow from the band sizes, and tiles are built only for the unresolved band pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.addresses import AddressedTable
from tocsin.llm.arrays import (
    hash_segments,
    union_sets,
    lengths_to_offsets,
    owners,
    concat_ranges,
    segment_sums,
)
from tocsin.llm.groups import SaltedGroups, connected_components
from tocsin.llm.texts import to_byte_buffer, iter_text_blocks, tokenize_words
from tocsin.scratch import materialize

# Approximate upper limits on the number of n-grams and sets per cell.
_GRAMS_PER_CELL = 1 << 20
_CELL_SETS = 1 << 10

# When only connected components are needed, groups with more cells than this skip the initial all-pairs comparison.
_SMALL_CELL_COUNT = 8

# Sets that together fill more cells than this are bucketed into at most _DISTANCE_BANDS bands.
_MAX_CELLS_WITHOUT_PIVOT = 2
_DISTANCE_BANDS = 256

# Distance bounds must clear the threshold by this margin, which far exceeds their rounding error.
_FLOAT_TOLERANCE = 1e-9

_MATRIX_COLUMNS = 1 << 12


class SetComparison:
    """Compare sets within candidate ``groups`` of ``(group, set_id)``, where ``set_id`` addresses a text in ``table``.

    ``sets`` holds each set's ``size`` and ``copies``, the number of rows it represents. Results contain ``(set_id,
    links, root)`` for each tile in which a set has links: the number of linked rows and the lowest connected set ID.
    """

    def __init__(
        self,
        table: AddressedTable,
        sets: DataFrame,
        groups: DataFrame,
        threshold: float,
        words: int,
    ):
        self._groups = groups
        self._settings = (threshold, words)
        with_leaders = SaltedGroups(groups, ["group"], "set_id").with_summary(
            leader=F.min("set_id")
        )
        with_leaders = (
            with_leaders.groupBy("set_id")
            .agg(F.min("leader").alias("leader"))
            .join(sets, "set_id")
        )
        self._led = materialize(
            with_leaders.select("set_id", "leader", "size", "copies")
        )
        texts = table.noted(self._led.selectExpr("set_id as row"), "text")
        self._texts = materialize(
            texts.withColumnRenamed("row", "set_id"), keep_order=True
        )

    def all_links(self) -> DataFrame:
        """Count all links. Cost is linear for a tight cluster and quadratic in the sets its pivot leaves unresolved."""
        cells = _assign_cells(self._led)
        is_large = F.col("cells") > _MAX_CELLS_WITHOUT_PIVOT
        if cells.filter(is_large).isEmpty():
            group_cells = (
                self._groups.join(cells, "set_id").select("group", "cell").distinct()
            )
            return self._compare(cells, _build_all_tiles(group_cells))

        banded_sets = _assign_distance_bands(
            self._distances_from_pivots(cells.filter(is_large)).join(
                self._led, "set_id"
            )
        )
        resolved_pairs = _resolve_band_pairs(banded_sets, 1 - self._settings[0])
        cells = cells.filter(~is_large).union(_assign_cells(banded_sets))
        group_cells = materialize(
            self._groups.join(cells, "set_id")
            .select("group", "leader", "cell")
            .distinct()
        )
        unresolved_pairs = _build_leader_pairs(group_cells).join(
            resolved_pairs, ["one", "other"], "anti"
        )
        return self._compare(
            cells, _build_tiles_for_pairs(unresolved_pairs, group_cells)
        ).union(_link_resolved_bands(banded_sets, resolved_pairs))

    def connecting_links(self) -> DataFrame:
        """Find enough links to recover the connected components, at linear cost for a large near-duplicate group.

        In a large group, each cell is first compared only with itself and the next cell. The sets are then reassigned
        so each large component has its own cells, and only tiles that could still merge two components are compared.
        """
        cells = _assign_cells(self._led)
        group_window = Window.partitionBy("group")
        group_cells = (
            self._groups.join(cells, "set_id").select("group", "cell").distinct()
        )
        window_cols = {
            "cells": F.count("*").over(group_window),
            "next": F.lead("cell").over(group_window.orderBy("cell")),
        }
        group_cells = materialize(group_cells.withColumns(window_cols))
        small_groups = group_cells.filter(f"cells <= {_SMALL_CELL_COUNT}")
        large_groups = group_cells.filter(f"cells > {_SMALL_CELL_COUNT}")
        adjacent_tiles = large_groups.selectExpr(
            "cell as low", "explode(array(cell, next)) as high"
        ).dropna()
        links = self._compare(
            cells,
            _build_all_tiles(small_groups.select("group", "cell")).union(
                adjacent_tiles
            ),
        )
        if large_groups.isEmpty():
            return links

        members = SaltedGroups(self._groups, ["group"], "set_id").join(
            large_groups.filter("next is null").select("group")
        )
        with_roots = with_component_roots(
            self._led.join(members, "set_id", "semi"), links
        )
        # A negative leader marks a component large enough to fill a cell.
        leader = F.expr(f"if(load >= {_GRAMS_PER_CELL}, -root, leader)")
        with_leaders = (
            SaltedGroups(with_roots, ["root"], "set_id")
            .with_summary(load=_total_set_weight())
            .withColumn("leader", leader)
            .drop("load")
        )
        cells = _assign_cells(materialize(with_leaders))
        group_cells = materialize(
            members.join(cells, "set_id").select("group", "leader", "cell").distinct()
        )
        unresolved_pairs = _build_leader_pairs(group_cells).filter(
            "one <> other or one > 0"
        )
        return links.union(
            self._compare(cells, _build_tiles_for_pairs(unresolved_pairs, group_cells))
        )

    def _distances_from_pivots(self, cells: DataFrame) -> DataFrame:
        """Compute each set's Jaccard ``distance`` from its pivot: the majority n-grams of its leader's first cell."""

        def build_pivot(cell: pa.Table) -> pa.Table:
            ngrams, counts = np.unique(
                np.concatenate(_build_member_ngram_sets(cell, words)),
                return_counts=True,
            )
            return pa.table(
                {
                    "leader": cell["leader"][:1],
                    "pivot": [ngrams[2 * counts > len(cell)].tobytes()],
                }
            )

        def compute_distances(cell: pa.Table, pivots: pa.Table) -> pa.Table:
            pivot = np.frombuffer(pivots["pivot"][0].as_py(), np.uint64)
            sets = _build_member_ngram_sets(cell, words)
            sizes = np.array([len(ngrams) for ngrams in sets])
            overlaps = segment_sums(
                np.isin(np.concatenate(sets), pivot).astype(np.int64),
                lengths_to_offsets(sizes),
            )
            return pa.table(
                {
                    "set_id": cell["set_id"],
                    "distance": 1 - overlaps / (sizes + len(pivot) - overlaps),
                }
            )

        words = self._settings[1]
        leader_cells = cells.select("leader", "cell").distinct()
        members = self._texts.join(cells.select("set_id", "cell"), "set_id").groupBy(
            "cell"
        )
        first_cells = cells.join(
            leader_cells.groupBy("leader").agg(F.min("cell").alias("cell")),
            ["leader", "cell"],
        )
        pivot_samples = self._texts.join(first_cells, "set_id").groupBy("leader")
        pivots = materialize(
            pivot_samples.applyInArrow(build_pivot, "leader long, pivot binary")
        )
        pivots_by_cell = (
            SaltedGroups(materialize(leader_cells), ["leader"], "cell")
            .join(pivots)
            .groupBy("cell")
        )
        return materialize(
            members.cogroup(pivots_by_cell).applyInArrow(
                compute_distances, "set_id long, distance double"
            )
        )

    def _compare(self, cells: DataFrame, tiles: DataFrame) -> DataFrame:
        def compare_tile(tile: pa.Table) -> pa.Table:
            return _compare_cells(tile, *settings)

        settings = self._settings
        tile_cell = F.explode(F.array_distinct(F.array("low", "high")))
        tiles_by_cell = (
            tiles.withColumn("cell", tile_cell)
            .groupBy("cell")
            .agg(F.expr("collect_set((low, high)) as tiles"))
        )
        # Attach tile assignments to the texts in their existing partitions, so the texts are shuffled only once.
        assignments = cells.join(tiles_by_cell, "cell").selectExpr(
            "set_id as row", "cell", "copies", "tiles"
        )
        members = AddressedTable(self._texts, "set_id").noted(assignments, "text")
        members = members.selectExpr(
            "row as set_id", "text", "cell", "copies", "inline(tiles)"
        )
        return materialize(
            members.groupBy("low", "high").applyInArrow(
                compare_tile, "set_id long, links long, root long"
            )
        )


def with_component_roots(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Add a ``root`` column holding the lowest set ID in each set's connected component."""
    roots = connected_components(
        links.filter("root <> set_id").selectExpr("set_id as node", "root")
    )
    return sets.join(roots.toDF("set_id", "root"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )


def _total_set_weight() -> Column:
    return F.sum(F.greatest("size", F.lit(_GRAMS_PER_CELL // _CELL_SETS)))


def _assign_cells(sets: DataFrame) -> DataFrame:
    """Hash-partition the sets of each ``leader`` into as many ``cells`` as their total weight requires."""
    with_counts = SaltedGroups(sets, ["leader"], "set_id").with_summary(
        cells=F.ceil(_total_set_weight() / _GRAMS_PER_CELL)
    )
    cell = F.xxhash64("leader", F.pmod(F.hash("set_id"), "cells"))
    return materialize(
        with_counts.select("set_id", "leader", "copies", "cells", cell.alias("cell"))
    )


def _assign_distance_bands(distances: DataFrame) -> DataFrame:
    """Bucket each leader's sets by distance into bands that fill at least a cell. The band becomes their ``leader``."""
    levels = SaltedGroups(
        distances.withColumn("level", F.floor(F.col("distance") * _DISTANCE_BANDS)),
        ["leader", "level"],
        "set_id",
    )
    preceding_weight = F.sum("load").over(
        Window.partitionBy("leader").orderBy("level")
    ) - F.col("load")
    bands = levels.summarize(load=_total_set_weight()).withColumn(
        "band", F.xxhash64("leader", F.floor(preceding_weight / _GRAMS_PER_CELL))
    )
    columns = [
        "set_id",
        "size",
        "copies",
        "distance",
        "leader as pivot",
        "band as leader",
    ]
    return materialize(levels.join(bands).selectExpr(columns))


def _resolve_band_pairs(banded_sets: DataFrame, max_distance: float) -> DataFrame:
    """Return band pairs ``(one, other)`` where all set pairs are within ``max_distance`` (``linked``) or none are."""
    agg_exprs = (
        "min(distance) as near",
        "max(distance) as far",
        "sum(copies) as copies",
        "min(set_id) as least",
    )
    bands = banded_sets.groupBy("pivot", "leader").agg(*map(F.expr, agg_exprs))
    all_linked = f"a.far + b.far < {max_distance - _FLOAT_TOLERANCE}"
    none_linked = (
        f"greatest(a.near - b.far, b.near - a.far) > {max_distance + _FLOAT_TOLERANCE}"
    )
    pairs = (
        bands.alias("a")
        .join(bands.alias("b"), "pivot")
        .filter(f"{all_linked} or {none_linked}")
    )
    columns = [
        "pivot",
        "a.leader as one",
        "b.leader as other",
        f"{all_linked} as linked",
        "b.copies",
        "b.least",
    ]
    return materialize(pairs.selectExpr(columns))


def _link_resolved_bands(
    banded_sets: DataFrame, resolved_pairs: DataFrame
) -> DataFrame:
    """Return ``(set_id, links, root)`` for fully linked bands, which all connect through the band nearest the pivot."""
    agg_exprs = (
        "sum(copies) as reached",
        "bool_or(one = other) as with_itself",
        "min(least) as least",
    )
    bands = (
        resolved_pairs.filter("linked")
        .groupBy("pivot", F.col("one").alias("leader"))
        .agg(*map(F.expr, agg_exprs))
    )
    bands = bands.withColumn(
        "root", F.min("least").over(Window.partitionBy("pivot"))
    ).drop("pivot")
    linked_sets = SaltedGroups(banded_sets, ["leader"], "set_id").join(bands)
    return materialize(
        linked_sets.selectExpr(
            "set_id", "reached - if(with_itself, copies, 0) as links", "root"
        )
    )


def _build_leader_pairs(group_cells: DataFrame) -> DataFrame:
    """Return all leader pairs ``(one, other)`` within each group, given ``(group, leader, cell)`` rows."""
    leaders = group_cells.select("group", "leader").distinct()
    return leaders.toDF("group", "one").join(leaders.toDF("group", "other"), "group")


def _build_tiles_for_pairs(pairs: DataFrame, group_cells: DataFrame) -> DataFrame:
    """Return the ``(low, high)`` cell pairs to compare for the given leader pairs."""
    low_cells = pairs.join(group_cells.toDF("group", "one", "low"), ["group", "one"])
    tiles = low_cells.join(
        group_cells.toDF("group", "other", "high"), ["group", "other"]
    )
    return tiles.filter("low <= high").select("low", "high")


def _build_all_tiles(group_cells: DataFrame) -> DataFrame:
    """Return all ``(low, high)`` cell pairs within each group, given ``(group, cell)`` rows."""
    return (
        group_cells.toDF("group", "low")
        .join(group_cells.toDF("group", "high"), "group")
        .filter("low <= high")
        .drop("group")
    )


def build_ngram_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Return each text's distinct n-grams as sorted 64-bit hashes."""
    tokens = tokenize_words(*to_byte_buffer(texts))
    word_counts = np.diff(tokens.offsets)
    ngram_counts = np.maximum(word_counts - words + 1, np.minimum(word_counts, 1))
    hashes = hash_segments(
        tokens.hashes,
        concat_ranges(tokens.offsets[:-1], ngram_counts),
        np.repeat(np.minimum(word_counts, words), ngram_counts),
    )
    sorted_hashes = map(np.sort, np.split(hashes, np.cumsum(ngram_counts)[:-1]))
    return [
        np.append(ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]])
        for ngrams in sorted_hashes
    ]


def _build_member_ngram_sets(members: pa.Table, words: int) -> list[np.ndarray]:
    return [
        ngrams
        for block in iter_text_blocks(members["text"].combine_chunks())
        for ngrams in build_ngram_sets(block, words)
    ]


def _compare_cells(members: pa.Table, threshold: float, words: int) -> pa.Table:
    """Compare all pairs of sets across two cells, or within a single cell."""
    members = members.sort_by("set_id")
    set_ids, copies, cell_ids = (
        members[name].to_numpy() for name in ("set_id", "copies", "cell")
    )
    low_idx, high_idx = (
        np.flatnonzero(cell_ids == members[side][0].as_py()) for side in ("low", "high")
    )
    sets = _build_member_ngram_sets(members, words)
    sizes = np.array([len(ngrams) for ngrams in sets])
    overlaps = _compute_intersection_sizes(
        [sets[i] for i in low_idx], [sets[i] for i in high_idx]
    )
    is_similar = (
        overlaps / (sizes[low_idx, None] + sizes[high_idx] - overlaps) >= threshold
    )
    left, right = np.nonzero(
        np.triu(is_similar, 1) if low_idx[0] == high_idx[0] else is_similar
    )
    left, right = low_idx[left], high_idx[right]

    links = np.zeros(len(set_ids), np.int64)
    roots = np.arange(len(set_ids))
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    union_sets(roots, left, right)
    return pa.table(
        {
            "set_id": set_ids[links > 0],
            "links": links[links > 0],
            "root": set_ids[roots[links > 0]],
        }
    )


def _compute_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray]
) -> np.ndarray:
    """Compute pairwise intersection sizes as a product of n-gram incidence matrices.

    Only n-grams present on both sides get a column. Columns are processed in chunks to bound memory use.
    """
    sides = []
    for sets in (left, right):
        ngrams = np.concatenate(sets)
        order = np.argsort(ngrams)
        sides.append(
            (
                ngrams[order],
                owners(np.array([len(ngram_set) for ngram_set in sets]))[order],
                len(sets),
            )
        )
    common_ngrams = np.intersect1d(
        *(ngrams[np.append(True, ngrams[1:] != ngrams[:-1])] for ngrams, _, _ in sides),
        True,
    )

    def build_incidence_matrix(
        columns: np.ndarray, ngrams: np.ndarray, set_idx: np.ndarray, n_sets: int
    ) -> np.ndarray:
        chunk = slice(
            np.searchsorted(ngrams, columns[0]),
            np.searchsorted(ngrams, columns[-1], "right"),
        )
        column_idx = np.searchsorted(columns, ngrams[chunk])
        is_match = columns[column_idx] == ngrams[chunk]
        matrix = np.zeros((n_sets, len(columns)), np.float32)
        matrix[set_idx[chunk][is_match], column_idx[is_match]] = 1
        return matrix

    overlaps = np.zeros((len(left), len(right)))
    for start in range(0, len(common_ngrams), _MATRIX_COLUMNS):
        columns = common_ngrams[start : start + _MATRIX_COLUMNS]
        overlaps += (
            build_incidence_matrix(columns, *sides[0])
            @ build_incidence_matrix(columns, *sides[1]).T
        )
    return overlaps
