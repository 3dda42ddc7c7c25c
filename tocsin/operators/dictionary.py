"""Build a fleet-wide template dictionary by merging similar signatures until convergence.

Merging only adds wildcards, and wildcards only increase similarity. The result is therefore independent of merge
order, and each task can merge any subset of the templates locally.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.evaluation import with_pushdown_barrier
from tocsin.functions.numbers import TOLERANCE
from tocsin.functions.signatures import (
    SHAPE_COLUMNS,
    SIMILARITY_THRESHOLD,
    WILDCARD,
    get_shape_columns,
)
from tocsin.functions.text import short_hash
from tocsin.operators.skew import get_max_group_rows, split_skewed_groups
from tocsin.scratch import materialize

# Maximum number of same-shape templates per block.
MAX_TEMPLATES_PER_BLOCK = 5000

# Approximate number of token pairs compared in one vectorized step.
_SCREENED_TOKENS = 1 << 23

# Approximate cost of adding a template to one more pool, as a fraction of the cost of comparing it with a full block.
_INDEXING_COST = 0.2

# Possible token counts for a composite pool key. The tokens are chosen within bands of a bounded number of positions.
_COMBINATION_SIZES = [2, 3, 4, 5]
_MAX_BAND_WIDTH = 12

# A position is selective if two templates match there with at most this probability.
_SELECTIVITY_THRESHOLD = 0.5


def _are_similar(left: np.ndarray, right: np.ndarray, similarity: float) -> np.ndarray:
    """Return a pairwise similarity mask for two sets of token id rows. The wildcard id 0 matches any token."""
    width = left.shape[1]
    left_tokens = left.T.copy()[:, :, None]
    right_tokens = right.T.copy()[:, None]
    matches = (left_tokens == right_tokens).view(np.uint8)
    matches |= (left_tokens == 0).view(np.uint8)
    matches |= (right_tokens == 0).view(np.uint8)
    min_matches = int(np.searchsorted(np.arange(width + 1) / width, similarity))
    return matches.sum(axis=0, dtype=np.min_scalar_type(width)) >= min_matches


def _merge_same_shape(rows: list[list[str]], similarity: float) -> list[str]:
    """Merge same-shape token lists until convergence, and return the final template for each."""
    # Encode tokens as integer ids, with 0 for the wildcard.
    codes, vocabulary = pd.factorize(
        np.array([WILDCARD, *(token for row in rows for token in row)], dtype=object)
    )
    token_ids = (
        codes[1:].reshape(len(rows), -1).astype(np.min_scalar_type(len(vocabulary)))
    )
    width = token_ids.shape[1]
    cluster_ids = np.arange(len(rows))
    is_active = np.ones(len(rows), dtype=bool)

    # A row whose tokens are nearly all unique can be merged into another, but can't seed a merge.
    is_wildcard = token_ids == 0
    is_shared = np.column_stack(
        [np.bincount(column)[column] > 1 for column in token_ids.T]
    )
    max_matches = (is_shared | is_wildcard).sum(axis=1) + is_wildcard.sum(axis=1).max()
    seeds = np.flatnonzero(max_matches / width >= similarity)
    while seeds.size:
        # Screen seeds in batches. An unmatched seed can still be matched by a row that gains wildcards later.
        candidates = np.flatnonzero(is_active)
        seed_batch, seeds = np.split(
            seeds, [_SCREENED_TOKENS // (width * len(candidates)) + 1]
        )
        for seed in seed_batch[
            _are_similar(token_ids[seed_batch], token_ids[candidates], similarity).sum(
                axis=1
            )
            > 1
        ]:
            while is_active[seed]:
                candidates = np.flatnonzero(is_active)
                members = candidates[
                    _are_similar(token_ids[[seed]], token_ids[candidates], similarity)[
                        0
                    ]
                ]
                if len(members) == 1:
                    break
                token_ids[seed] *= (token_ids[members] == token_ids[seed]).all(axis=0)
                is_active[members] = members == seed
                cluster_ids[~is_active[cluster_ids]] = seed
        seeds = seeds[is_active[seeds]]
    templates = {
        row: " ".join(vocabulary[token_ids[row]])
        for row in np.flatnonzero(is_active).tolist()
    }
    return [templates[row] for row in cluster_ids.tolist()]


def merge_templates(
    templates: Sequence[str], similarity: float = SIMILARITY_THRESHOLD
) -> list[str]:
    """Merge a bounded list of templates of any shape, and return the merged template for each input."""
    rows = [template.split(" ") for template in templates]
    merged = list(templates)
    indices_by_shape = defaultdict(list)
    for index, row in enumerate(rows):
        indices_by_shape[len(row), row[0]].append(index)
    for indices in indices_by_shape.values():
        if len(indices) > 1:
            for index, template in zip(
                indices,
                _merge_same_shape([rows[index] for index in indices], similarity),
            ):
                merged[index] = template
    return merged


def _merge_within_batch(template_col: str, similarity: float) -> Column:
    @F.arrow_udf("string")
    def merge_batch(batch: pa.Array) -> pa.Array:
        return pa.array(merge_templates(batch.to_pylist(), similarity), pa.string())

    return merge_batch.asNondeterministic()(template_col)


def _merge_blocks(
    templates: DataFrame, block_keys: Sequence[str], similarity: float
) -> DataFrame:
    """Merge within blocks of bounded size, and return each changed ``template`` with its replacement in ``became``."""

    @F.arrow_udf("array<string>")
    def merge_each_block(blocks: pa.Array) -> pa.Array:
        return pa.array(
            [merge_templates(block, similarity) for block in blocks.to_pylist()],
            blocks.type,
        )

    blocks = (
        templates.groupBy(*block_keys)
        .agg(F.collect_list("template").alias("template"))
        .where("size(template) > 1")
    )
    merged = blocks.select("template", merge_each_block("template").alias("became"))
    return merged.select(F.inline(F.arrays_zip("template", "became"))).where(
        "template <> became"
    )


def _count_wildcards(template: str) -> Column:
    return F.expr(
        f"size(filter(split({template}, ' '), token -> token = '{WILDCARD}'))"
    )


def _explode_tokens(templates: DataFrame) -> DataFrame:
    """Explode templates into one row per non-wildcard ``token``, with its ``position``."""
    tokens = templates.select(
        "*", F.posexplode(F.split("template", " ")).alias("position", "token")
    )
    return tokens.where(F.col("token") != WILDCARD)


def _filter_mergeable(templates: DataFrame, similarity: float) -> DataFrame:
    """Filter out templates that can't merge with any other in their current form.

    A token that is unique within its shape and position can only match a wildcard.
    """
    token_groups = _explode_tokens(templates).groupBy(
        *SHAPE_COLUMNS, "position", "token"
    )
    unique_tokens = token_groups.agg(
        F.count("*").alias("holders"), F.min("template").alias("template")
    ).where("holders = 1")
    max_wildcards = materialize(
        templates.groupBy(*SHAPE_COLUMNS).agg(
            F.max(_count_wildcards("template")).alias("most_wildcards")
        )
    )
    return (
        templates.join(unique_tokens.groupBy("template").count(), "template", "left")
        .join(max_wildcards, SHAPE_COLUMNS)
        .where(
            F.expr("(token_count - coalesce(count, 0) + most_wildcards) / token_count")
            >= similarity
        )
        .select(templates.columns)
    )


def _build_heuristic_blocks(templates: DataFrame, limit: int) -> DataFrame:
    """Hash each shape into blocks of about ``limit`` templates, and replicate its most general template to every block.

    In real logs, nearly all templates merge into that one.
    """
    shape_stats = templates.groupBy(*SHAPE_COLUMNS).agg(
        F.ceil(F.count("*") / limit).alias("slices"),
        F.max(F.struct(_count_wildcards("template"), "template"))["template"].alias(
            "widest"
        ),
    )
    block_ids = "if(template = widest, sequence(0, slices - 1), array(pmod(xxhash64(template), slices)))"
    return templates.join(materialize(shape_stats), SHAPE_COLUMNS).selectExpr(
        *templates.columns, f"explode({block_ids}) as block"
    )


def _build_candidate_pools(
    templates: DataFrame, limit: int, similarity: float
) -> DataFrame:
    """Assign candidate pools so that every mergeable pair shares a ``pool`` where one of them is a probe (``seeks``).

    Two similar templates with few wildcards must have many tokens in common. They therefore share one of their rarest
    tokens (prefix filtering), and all tokens of one combination from ``_build_position_combinations``. Each shape uses
    the strategy with the lowest estimated cost: either kind of pool key, or a full search of the shape. Templates with
    more wildcards always probe a pool containing their entire shape.
    """
    min_matches = F.ceil(F.col("token_count") * similarity - TOLERANCE)
    wildcard_limit = F.least(
        F.percentile_approx(_count_wildcards("template"), 0.99),
        F.floor(min_matches / 2) - 1,
    )
    shape_stats = materialize(
        templates.groupBy(*SHAPE_COLUMNS).agg(
            wildcard_limit.alias("few"), F.count("*").alias("total")
        )
    )
    classified = templates.join(shape_stats, SHAPE_COLUMNS).withColumn(
        "is_narrow", _count_wildcards("template") <= F.col("few")
    )

    tokens = _explode_tokens(classified.where("is_narrow"))
    token_keys = [*SHAPE_COLUMNS, "position", "token"]
    token_counts = materialize(tokens.groupBy(*token_keys).count())
    rarity_rank = F.row_number().over(
        Window.partitionBy("template").orderBy("count", "position")
    )
    ranked = tokens.join(token_counts, token_keys).withColumn("rarity", rarity_rank)
    rare_tokens = ranked.where(
        F.col("rarity") <= F.col("token_count") - min_matches + F.col("few") + 1
    )
    rare_tokens = materialize(rare_tokens.where("count > 1"))

    indexing_cost = limit * _INDEXING_COST
    token_costs = shape_stats.join(
        rare_tokens.groupBy(*SHAPE_COLUMNS).agg(
            F.sum(F.col("count") + indexing_cost).alias("cost")
        ),
        SHAPE_COLUMNS,
        "left",
    )
    strategies = (
        shape_stats.selectExpr(
            *SHAPE_COLUMNS, "'whole' as way", f"double(total + {indexing_cost}) as cost"
        )
        .union(
            token_costs.selectExpr(*SHAPE_COLUMNS, "'rarest'", "nvl(cost, 0) / total")
        )
        .unionByName(
            _build_position_combinations(
                token_counts,
                shape_stats.withColumn("shared", min_matches - 2 * F.col("few")),
                indexing_cost,
            ),
            allowMissingColumns=True,
        )
    )
    best_strategy = strategies.groupBy(*SHAPE_COLUMNS).agg(
        F.min(F.struct("cost", "way", "combinations")).alias("best")
    )
    best_strategy = materialize(
        best_strategy.select(*SHAPE_COLUMNS, "best.way", "best.combinations")
    )

    by_token = rare_tokens.join(
        best_strategy.where("way = 'rarest'"), SHAPE_COLUMNS, "semi"
    )
    by_combination = classified.where("is_narrow").join(
        best_strategy.where("way = 'combined'"), SHAPE_COLUMNS
    )
    by_combination = with_pushdown_barrier(
        by_combination, "tokens", F.split("template", " ")
    )
    pool_keys = "transform(combinations, positions -> xxhash64(positions, transform(positions, at -> tokens[at])))"
    return (
        classified.join(best_strategy, SHAPE_COLUMNS)
        .selectExpr(
            *templates.columns, "0L as pool", "way = 'whole' or not is_narrow as seeks"
        )
        .union(
            by_token.selectExpr(*templates.columns, "xxhash64(position, token)", "true")
        )
        .union(
            by_combination.selectExpr(
                *templates.columns, f"explode({pool_keys})", "true"
            )
        )
    )


def _build_position_combinations(
    token_counts: DataFrame, shape_stats: DataFrame, indexing_cost: float
) -> DataFrame:
    """Build position ``combinations`` per shape and size so that templates with ``shared`` equal tokens match on one.

    Positions are assigned round-robin to few enough bands that one band must contain ``size`` of the equal tokens
    (pigeonhole principle), and combinations are formed only within bands. Individually common tokens rarely co-occur,
    so pools shrink geometrically with the size. Non-selective positions are excluded and assumed to match. The ``cost``
    per template assumes independent positions; a bad estimate affects runtime but never causes a missed merge.
    """
    match_probability = F.sum(F.pow(F.col("count") / F.col("total"), 2)).alias("chance")
    positions = (
        token_counts.join(shape_stats, SHAPE_COLUMNS)
        .groupBy(*SHAPE_COLUMNS, "total", "shared", "position")
        .agg(match_probability)
    )
    selective_positions = positions.groupBy(*SHAPE_COLUMNS, "total").agg(
        F.expr(
            f"sort_array(collect_list(struct(chance, position)) filter (where chance <= {_SELECTIVITY_THRESHOLD})) as places"
        ),
        F.expr(f"min(shared) - count_if(chance > {_SELECTIVITY_THRESHOLD}) as shared"),
    )
    by_size = selective_positions.withColumn(
        "size", F.explode(F.lit(_COMBINATION_SIZES))
    )
    by_size = by_size.withColumn("bands", F.expr("(shared - 1) div (size - 1)"))
    by_size = by_size.where(f"bands > 0 and size(places) <= bands * {_MAX_BAND_WIDTH}")
    bands = "explode(transform(sequence(0, bands - 1), band -> filter(places, (_, at) -> at % bands = band))) as band"
    masks = "explode(filter(sequence(0, shiftleft(1, size(band)) - 1), mask -> bit_count(mask) = size)) as mask"
    combinations = by_size.selectExpr(
        *SHAPE_COLUMNS, "total", "size", bands
    ).selectExpr("*", masks)
    combinations = combinations.withColumn(
        "chosen", F.expr("filter(band, (_, at) -> getbit(mask, at) = 1)")
    )
    pool_size = F.expr(
        "aggregate(chosen, double(total), (expected, place) -> expected * place.chance)"
    )
    strategies = combinations.groupBy(*SHAPE_COLUMNS, "size").agg(
        F.sum(pool_size + indexing_cost).alias("cost"),
        F.collect_list("chosen.position").alias("combinations"),
    )
    return strategies.selectExpr(
        *SHAPE_COLUMNS, "'combined' as way", "cost", "combinations"
    )


def _build_exhaustive_blocks(pools: DataFrame, limit: int) -> DataFrame:
    """Split each pool into slices, and create a block for every pair of slices where at least one contains probes."""
    slice_counts = (
        f"ceil(count_if(seeks) / {limit}) as seeking",
        f"ceil(count_if(not seeks) / {limit}) as rest",
    )
    pool_sizes = pools.groupBy(*SHAPE_COLUMNS, "pool").agg(
        *map(F.expr, slice_counts), F.count("*").alias("members")
    )
    pool_sizes = materialize(
        pool_sizes.where("seeking > 0 and members > 1").drop("members")
    )
    sliced = pools.join(pool_sizes, [*SHAPE_COLUMNS, "pool"]).selectExpr(
        "*",
        "if(seeks, pmod(xxhash64(template), seeking), seeking + pmod(xxhash64(template), rest)) as slice",
        "explode(sequence(0, seeking + if(seeks, rest, 0) - 1)) as other",
    )
    return sliced.selectExpr(
        *SHAPE_COLUMNS,
        "template",
        "(pool, least(slice, other), greatest(slice, other)) as block",
    )


def _merge_skewed_shapes(
    templates: DataFrame, limit: int, similarity: float
) -> DataFrame:
    """Like ``_merge_blocks``, for shapes too large for one block. Iterates until an exhaustive pass finds no merges."""
    current = templates.selectExpr(*SHAPE_COLUMNS, "template", "template as original")
    is_exhaustive = False
    while True:
        active = materialize(current.select(*SHAPE_COLUMNS, "template").distinct())
        if is_exhaustive:
            blocks = _build_exhaustive_blocks(
                _build_candidate_pools(
                    materialize(_filter_mergeable(active, similarity)),
                    limit,
                    similarity,
                ),
                limit,
            )
        else:
            blocks = _build_heuristic_blocks(active, limit)
        candidate_changes = _merge_blocks(blocks, [*SHAPE_COLUMNS, "block"], similarity)
        most_general = F.max(F.struct(_count_wildcards("became"), "became"))["became"]
        changes = materialize(
            candidate_changes.groupBy("template").agg(most_general.alias("became"))
        )
        if not changes.isEmpty():
            current = materialize(_apply_template_changes(current, changes))
        elif is_exhaustive:
            return current.where("original <> template").selectExpr(
                "original as template", "template as became"
            )
        is_exhaustive = not is_exhaustive


def _apply_template_changes(rows: DataFrame, changes: DataFrame) -> DataFrame:
    updated = rows.join(changes, "template", "left").withColumn(
        "template", F.coalesce("became", "template")
    )
    return updated.select(rows.columns)


def build_dictionary(
    signatures: DataFrame, similarity: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return each ``signature`` and its ``line_count`` with its final template and that template's total line count."""
    initial_templates = materialize(
        signatures.select(
            "signature",
            "line_count",
            _merge_within_batch("signature", similarity).alias("template"),
        )
    )
    limit = min(MAX_TEMPLATES_PER_BLOCK, get_max_group_rows(signatures))
    shape_groups = split_skewed_groups(
        initial_templates.select("template")
        .distinct()
        .withColumns(get_shape_columns("template")),
        SHAPE_COLUMNS,
        limit,
    )
    changes = shape_groups.map(
        light=lambda templates: _merge_blocks(templates, SHAPE_COLUMNS, similarity),
        heavy=lambda templates: _merge_skewed_shapes(templates, limit, similarity),
    )
    assignments = _apply_template_changes(
        initial_templates, materialize(changes.union())
    )
    totals = materialize(
        assignments.groupBy("template").agg(F.sum("line_count").alias("template_lines"))
    )
    return assignments.join(totals, "template").select(
        "signature",
        "line_count",
        short_hash("template").alias("template_id"),
        "template",
        "template_lines",
    )
