"""Named queries over a text corpus. Each takes a SparkSession and a data directory, and reads its tables in full."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm.centroids import cluster_vectors, quantize
from tocsin.llm.decontamination import decontaminate
from tocsin.llm.encoding import encode_with_round_trip_check
from tocsin.llm.exact_copies import mark_exact_duplicates
from tocsin.llm.hamming_search import find_nearest_neighbors, binarize_vector
from tocsin.llm.language import fit_languages
from tocsin.llm.mixing import MixConfig, cyclic_weights, plan_mix, word_count
from tocsin.llm.near_copies import jaccard_join
from tocsin.llm.pieces import PieceModel
from tocsin.llm.quality import QualityModel, fit_quality
from tocsin.llm.repeated_spans import remove_repeated_spans
from tocsin.llm.spelling import count_words, group_variants, extract_letter_runs
from tocsin.llm.tables import (
    LABELS_HOLDOUT_FOLD,
    LANGUAGES_HOLDOUT_FOLD,
    load,
    load_training_labels,
)
from tocsin.llm.token_counts import count_tokens
from tocsin.llm.toxicity import ToxicityModel, fit_toxicity
from tocsin.scratch import materialize

SOURCE_WEIGHTS = (5, 2, 1)
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and check that they decode to the original text."""
    encoded = encode_with_round_trip_check("text", PieceModel.load(tokenizer)).alias(
        "encoded"
    )
    docs = load(spark, data_dir, "documents").select("doc_id", encoded)
    return docs.select(
        "doc_id",
        "encoded.ids",
        F.size("encoded.ids").alias("n_tokens"),
        "encoded.round_trip",
    )


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's language, source, byte count and token count, for planning a training budget."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    n_tokens = count_tokens("text", PieceModel.load(tokenizer)).alias("n_tokens")
    return load(spark, data_dir, "documents").select(
        "doc_id", "lang", "source", n_bytes, n_tokens
    )


def source_mix(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    sizes = materialize(
        load(spark, data_dir, "documents").select(
            "doc_id", "source", word_count("text").alias("size")
        )
    )
    weights = cyclic_weights(sizes, SOURCE_WEIGHTS)
    mix_plan = plan_mix(
        sizes, weights, MixConfig(size="size", keys=["doc_id", "size"], seed=seed)
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "copies",
        "source",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document retained from its group of exact duplicates."""
    marked = mark_exact_duplicates(load(spark, data_dir, "documents"))
    return marked.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        "sha2(nvl(text, ''), 256) as text_sha256",
    )


EXACT_COPY_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard threshold 0.8 on word 5-grams."""
    return jaccard_join(load(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "links", "class_size", "kept"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that already occur in an earlier document or earlier in the same document."""
    cleaned = remove_repeated_spans(load(spark, data_dir, "documents"))
    removed_bytes = "aggregate(removed_ranges, 0L, (total, cut) -> total + cut.stop - cut.start) as removed_bytes"
    return cleaned.selectExpr(
        "doc_id", "text", "removed_sentences", removed_bytes, "removed_ranges"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, *, k: int = 10) -> DataFrame:
    """For each embedding whose ID is divisible by 100, find its k nearest neighbors by sign-bit Hamming distance."""
    vectors = load(spark, data_dir, "embeddings")
    dimensions = vectors.selectExpr("nvl(max(array_size(embedding)), 0)").first()[0]
    codes = vectors.select(
        F.col("vec_id").alias("id"),
        binarize_vector(F.col("embedding"), dimensions).alias("code"),
    )
    return find_nearest_neighbors(codes.filter("id % 100 = 0"), codes, k)


NEAREST_EMBEDDINGS_SQL = """
WITH codes AS (
    SELECT DISTINCT vec_id, array_to_string([if(x > 0 AND NOT isnan(x), '1', '0') FOR x IN embedding], '') AS code
    FROM embeddings
    WHERE vec_id IS NOT NULL AND embedding IS NOT NULL
)
SELECT asker.vec_id AS query_id,
       row_number() OVER (PARTITION BY asker.vec_id ORDER BY hamming(asker.code, item.code), item.vec_id)::INT AS rank,
       item.vec_id AS neighbor_id, hamming(asker.code, item.code)::INT AS distance
FROM codes asker, codes item
WHERE asker.vec_id % 100 = 0
QUALIFY rank <= 10
"""


def embedding_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 16, rounds: int = 3, seed: int = 1
) -> DataFrame:
    """Run k-means on the finite 64-dimensional embeddings, quantized to 1/64, and report each cluster's inertia."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", "embedding")
    seed_order = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    result = cluster_vectors(
        vectors, quantize(F.col("embedding"), 64), 64, seed_order, k=k, rounds=rounds
    )
    assignments = materialize(result.rows.select("vec_id", "cluster", "distance"))
    inertia_by_cluster = dict(assignments.groupBy("cluster").sum("distance").take(k))
    inertias = F.lit([inertia_by_cluster.get(cluster, 0) for cluster in range(k)]).cast(
        "array<bigint>"
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in result.centroids.tolist()
    ]
    return assignments.select(
        "*",
        F.get(inertias, "cluster").alias("cluster_inertia"),
        F.lit(sum(inertia_by_cluster.values())).cast("long").alias("inertia"),
        F.get(F.lit(digests).cast("array<string>"), "cluster").alias("centroid_sha256"),
    )


EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE points AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS point,
           row_number() OVER (ORDER BY sha256('1:' || vec_id), embedding) AS place
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids AS (
    SELECT 0 AS done, place::INT - 1 AS cluster, point AS centroid FROM points WHERE place <= 16
    UNION ALL (
        WITH nearest AS (
            SELECT any_value(point) AS point, arg_min(cluster, (list_sum(squares), cluster)) AS cluster
            FROM (SELECT *, [(point[i] - centroid[i]) ** 2 FOR i IN range(1, 65)] AS squares FROM points, centroids)
            GROUP BY place
        ), means AS (
            SELECT cluster, list(mean ORDER BY i) AS mean
            FROM (SELECT cluster, i, floor(avg(point[i]))::BIGINT AS mean FROM nearest, range(1, 65) r(i) GROUP BY ALL)
            GROUP BY cluster
        )
        SELECT done + 1, cluster, coalesce(mean, centroid) FROM centroids LEFT JOIN means USING (cluster) WHERE done < 3
    )
), assigned AS (
    SELECT vec_id, cluster, centroid,
           list_sum([(point[i] - centroid[i]) ** 2 FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids
    WHERE done = 3
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM assigned
"""


def benchmark_overlap(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Count each document's words covered by benchmark n-grams of ``window`` words, and report the matched items."""
    return decontaminate(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "benchmark"),
        window=window,
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS place, * EXCLUDE (text),
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)
), windows AS (
    SELECT id::VARCHAR AS item, least(len(words), 10) AS size,
           unnest([array_to_string(words[i : i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT place, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT place, count(DISTINCT word) AS n_hit, list(DISTINCT item ORDER BY item) FILTER (item IS NOT NULL) AS items
    FROM (SELECT place, item, start + unnest(range(size)) AS word FROM stretches JOIN windows USING (size, phrase))
    GROUP BY place
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (place)
WHERE NOT is_item
"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each word with 5+ letters and 3+ occurrences to a much more frequent word at edit distance 1, if any."""
    occurrences = load(spark, data_dir, "documents").select(
        F.explode(extract_letter_runs("text")).alias("word")
    )
    return group_variants(count_words(occurrences))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents outside the holdout fold, then score all documents."""
    docs = load(spark, data_dir, "documents")
    return _classify_documents(
        docs,
        fit_toxicity(docs, load_training_labels(spark, data_dir, "toxic")),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents outside the holdout fold, then score all documents."""
    docs = load(spark, data_dir, "documents")
    return _classify_documents(
        docs,
        fit_quality(docs, load_training_labels(spark, data_dir, "quality")),
        QUALITY_THRESHOLD,
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on the documents outside the holdout fold, then predict every document's language."""
    docs = load(spark, data_dir, "documents")
    model = fit_languages(LANGUAGES_HOLDOUT_FOLD.others(docs))
    predictions = docs.select(
        "doc_id",
        LANGUAGES_HOLDOUT_FOLD.holds().alias("held_out"),
        model.identify("text").alias("found"),
    )
    output_exprs = [
        "found.closest as lang_pred",
        "found.confidence as score",
        "found.cross_entropy",
        "found.rejected",
    ]
    return predictions.selectExpr("doc_id", "held_out", *output_exprs)


def _classify_documents(
    docs: DataFrame, model: QualityModel | ToxicityModel, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id",
        LABELS_HOLDOUT_FOLD.holds().alias("held_out"),
        model.score("text").alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
