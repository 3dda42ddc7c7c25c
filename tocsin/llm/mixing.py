"""Mix sources to target weights using Pareto order sampling.

A source whose target is 2.4 times its size contributes two copies of every document, plus a sample for the remainder.
The sample is stratified into narrow length bands. Each band's sample size is fixed up front, so the sampled word
count stays close to the target and the source's length distribution is preserved. Within a band, documents are
included with probability proportional to size: they are ranked by their random odds divided by their inclusion
odds, and the lowest ranks are selected (Rosén, "On Sampling with Probability Proportional to Size").

Text is never shuffled and bands are not fully sorted. A histogram of the ranks locates the bin with each band's cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.addresses import AddressedTable, unique_column_name
from tocsin.llm.groups import SaltedGroups
from tocsin.scratch import materialize

_BANDS_PER_DOUBLING = 4
_RANDOM_RANGE = 1 << 52

# Process bands from longest to shortest documents, carrying the rounding error forward into the next band.
_SAMPLE_SIZES_SQL = """
aggregate(
    bands,
    named_struct('owed', 0d, 'picks', cast(array() as array<bigint>)),
    (so_far, band) -> transform(
        array(least(band.docs, greatest(0, floor(
            0.5 + if(band.words = 0, fraction * band.docs, (so_far.owed + fraction * band.words) / band.pick_words)
        )))),
        picks -> named_struct(
            'owed', so_far.owed + fraction * band.words - picks * band.pick_words,
            'picks', array_append(so_far.picks, picks)
        )
    )[0]
).picks
"""


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning weights round-robin to sources in code point order, nulls last."""
    index = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(
        cycle
    )
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit([float(weight) for weight in cycle])[index])
    )


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a mix.

    The total target is ``share`` times the total input size. Each source's target is capped at ``max_copies`` times
    its size, and the excess is redistributed by weight. Row size comes from the column named by ``size``, defaulting
    to the word count of the full ``text``; null and negative sizes count as 0. A row's random draw depends only on
    ``keys`` and ``seed``, so reruns are deterministic.
    """

    share: float = 1.0
    max_copies: int = 3
    size: str | None = None
    keys: Sequence[str] = ("doc_id", "text")
    seed: int = 0


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add each row's ``size``, its source's ``source_size`` and ``target``, and its number of ``copies`` in the mix.

    ``weights`` has columns ``(source, weight)``. Null is treated as a regular source. Sources with no positive weight
    or no words get zero copies, and empty input gives empty output. Duplicate rows are sampled individually, and rank
    ties go to the row stored first. Texts may have any length. Other columns pass through, unless their names collide
    with the four added columns.
    """
    table = AddressedTable.of(docs)
    added_cols = ["size", "source_size", "target", "copies"]
    annotations = _compute_row_copies(table, weights, config).select("row", *added_cols)
    return table.annotate(
        annotations, lambda annotation: {name: annotation[name] for name in added_cols}
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Build the mix by repeating each row, unchanged, the number of times given by :func:`plan_mix`."""
    table = AddressedTable.of(docs)
    copy_col = unique_column_name(docs, "copy")
    annotations = (
        _compute_row_copies(table, weights, config)
        .filter("copies > 0")
        .select("row", "copies")
    )
    return table.annotate(
        annotations,
        lambda annotation: {
            copy_col: F.explode(F.array_repeat(F.lit(0), annotation["copies"]))
        },
    ).drop(copy_col)


def with_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target`` to a DataFrame with one ``(source_size, weight)`` row per source.

    Uses water-filling: each candidate level assumes that the first sources to saturate are capped and the others
    split the remainder. Every candidate is a lower bound on the true size per unit weight, and the largest is exact.
    """
    cap = F.col("source_size") * float(max_copies)
    global_window = Window.partitionBy()
    saturation_window = global_window.orderBy(
        F.try_divide(cap, "weight").asc_nulls_last(), "source"
    )
    capped_size = (
        F.sum(cap).over(saturation_window.rowsBetween(Window.unboundedPreceding, 0))
        - cap
    )
    uncapped_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    total_target = share * F.sum("source_size").over(global_window)
    candidates = sources.withColumn(
        "level", F.try_divide(total_target - capped_size, uncapped_weight)
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return candidates.withColumn("target", F.least(cap, level * F.col("weight"))).drop(
        "level"
    )


def _compute_row_copies(
    table: AddressedTable, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute the size, stratum and number of ``copies`` for each ``row``."""
    size = F.greatest(
        F.col(config.size).cast("long") if config.size else word_count("text"), F.lit(0)
    )
    draw = (
        F.pmod(F.xxhash64(F.lit(config.seed), *config.keys), F.lit(_RANDOM_RANGE)) + 0.5
    ) / _RANDOM_RANGE
    band = F.coalesce(F.floor(F.log2("size") * _BANDS_PER_DOUBLING), F.lit(-1))
    rows = materialize(table.select("source", size.alias("size"), draw.alias("draw")))
    rows = rows.withColumn("stratum", F.struct("source", band.alias("band"))).drop(
        "source"
    )

    ranked = SaltedGroups(rows, ["stratum"], "row").join(
        materialize(_build_strata(rows, weights, config))
    )
    ranked = materialize(
        ranked.withColumn("order", F.struct(_pareto_rank().alias("rank"), "row"))
    )
    with_cutoffs = SaltedGroups(ranked, ["stratum"], "row").join(
        _compute_stratum_cutoffs(ranked), "left"
    )
    return with_cutoffs.withColumn(
        "copies",
        F.expr("int(whole_copies) + if(order.rank = 0 or order <= cutoff, 1, 0)"),
    )


def _build_strata(rows: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``whole_copies`` and the sample size (``picks``) per source and band. The number of bands is small."""
    bands = rows.groupBy("stratum.source", "stratum.band").agg(
        F.count("*").alias("docs"),
        F.sum("size").alias("words"),
        F.expr(
            "double(sum(cast(size as decimal(18)) * size)) / greatest(sum(size), 1) as pick_words"
        ),
    )
    sources = bands.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.expr(
            "sort_array(collect_list(struct(band, docs, words, pick_words)), false) as bands"
        ),
    )
    deduped_weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.max("weight").alias("weight")
    )
    sources = sources.join(deduped_weights, F.expr("source <=> weighed"), "left")
    sources = sources.withColumn(
        "weight", F.expr("greatest(nanvl(double(weight), 0), 0)")
    )
    rate = F.expr("nvl(try_divide(target, source_size), 0)")
    with_targets = with_source_targets(sources, config.share, config.max_copies)
    with_rates = with_targets.withColumns(
        {"whole_copies": F.floor(rate), "fraction": rate % 1}
    )
    strata = with_rates.selectExpr(
        "*", f"inline(arrays_zip(bands, {_SAMPLE_SIZES_SQL})) as (totals, picks)"
    )
    stratum = F.struct("source", "totals.band").alias("stratum")
    return strata.select(
        stratum,
        "source_size",
        "target",
        "whole_copies",
        "totals.docs",
        "totals.words",
        "picks",
    )


def _pareto_rank() -> Column:
    """Return a row's random odds divided by its inclusion odds: 0 if always included, null if never included."""
    inclusion_prob = F.expr(
        "least(nvl(try_divide(double(picks) * size, words), picks / docs), 1)"
    )
    draw = F.col("draw")
    return draw / (1 - draw) * F.try_divide(1 - inclusion_prob, inclusion_prob)


def _compute_stratum_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the sort key of each stratum's last sampled row. Its n rows form sqrt(n) bins of about sqrt(n) rows."""
    binned = ranked.filter("picks > 0").withColumn(
        "bin", F.expr("ceil(sqrt(docs) * order.rank / (1 + order.rank))")
    )
    bins = SaltedGroups(binned, ["stratum", "picks", "bin"], "row")
    preceding_count = F.sum("count").over(
        Window.partitionBy("stratum").orderBy("bin")
    ) - F.col("count")
    histogram = bins.summarize(count=F.count("*")).withColumn(
        "wanted", F.col("picks") - preceding_count
    )
    candidates = bins.join(histogram.filter("bin > 0 and wanted between 1 and count"))
    numbered = candidates.withColumn(
        "place", F.row_number().over(Window.partitionBy("stratum").orderBy("order"))
    )
    return numbered.filter("place = wanted").selectExpr("stratum", "order as cutoff")
