"""Log template mining, done from scratch for each alert run (based on He, Zhu, Zheng and Lyu, "Drain", 2017).

Lines are processed in time order. A line either matches the most similar template of its shape, which is then
generalized to the tokens they share, or creates a new template. The result depends on that order, but shapes never
interact, so each bucket (one run and shape) is an independent, sequential scan.

A bucket's first line creates a template, and a line with the same signature as the previous line gets the same
template. The Python UDF therefore receives signatures only where they change within a bucket, and never messages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import NANOS_PER_SECOND, floor_div
from tocsin.functions.signatures import (
    SHAPE_COLUMNS,
    SIMILARITY_THRESHOLD,
    WILDCARD,
    get_shape_columns,
    with_signature,
)
from tocsin.functions.text import short_hash
from tocsin.operators.log_lines import RUN_KEYS
from tocsin.operators.ordering import with_row_numbers, top_n_per_group
from tocsin.operators.skew import (
    replicate_to_slices,
    salt_into_slices,
    split_skewed_groups,
    choose_partition_count,
)
from tocsin.scratch import materialize

# A bucket holds at most this many templates. Further unmatched lines are labelled with their own signature.
MAX_TEMPLATES_PER_BUCKET = 100

BUCKET_KEYS = [*RUN_KEYS, *SHAPE_COLUMNS]
LINE_ORDER = ["ts_ns", "container", "message"]

# Candidate lines tested per skewed bucket in each pass. This affects only the number of passes, never the result.
_SUSPECTS_PER_PASS = 1000


class _Bucket:
    """The templates of one bucket. ``demands`` holds each template's non-wildcard ``(position, token)`` pairs."""

    def __init__(self, similarity: float, capacity: int):
        self.similarity = similarity
        self.capacity = capacity
        self.demands: list[set[tuple[int, str]]] = []
        self.texts: list[str] = []

    def label(self, signature: str) -> tuple[str, int | None, bool]:
        """Assign a signature to a template; return the template, its slot (if any) and whether the bucket changed."""
        tokens = signature.split(" ")
        token_pairs = set(enumerate(tokens))
        unmatched = [required - token_pairs for required in self.demands]
        if WILDCARD in tokens:
            token_pairs = {pair for pair in token_pairs if pair[1] != WILDCARD}
            conflicts = [
                sum(tokens[position] != WILDCARD for position, _ in pairs)
                for pairs in unmatched
            ]
        else:
            conflicts = list(map(len, unmatched))

        if (
            conflicts
            and (len(tokens) - min(conflicts)) / len(tokens) >= self.similarity
        ):
            slot = conflicts.index(min(conflicts))
            if unmatched[slot]:
                shared = self.demands[slot] = self.demands[slot] & token_pairs
                self.texts[slot] = " ".join(
                    pair[1] if pair in shared else WILDCARD
                    for pair in enumerate(tokens)
                )
            return self.texts[slot], slot, bool(unmatched[slot])
        if len(self.texts) == self.capacity:
            return signature, None, False
        self.demands.append(token_pairs)
        self.texts.append(signature)
        return signature, len(self.texts) - 1, True


def _make_change_tracker(new_bucket: Callable[[], _Bucket]):
    """Build a stateful Arrow UDF that labels each signature change and forward-fills the result within its bucket.

    Rows must be sorted by bucket and line order. The UDF takes a flag for each bucket's first line, plus the previous
    and current signatures, which are set only where they differ. The result is null until a bucket's first change.
    """
    result_type = pa.struct(
        [("template", pa.string()), ("slot", pa.int32()), ("turned", pa.bool_())]
    )

    def track_changes(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        bucket = None
        current_id = None
        buckets_seen = 0
        last_result = None
        for is_first, old, new in batches:
            is_first, is_change = (
                flags.to_numpy(zero_copy_only=False)
                for flags in (is_first, new.is_valid())
            )
            bucket_ids = buckets_seen + np.cumsum(is_first)
            results = [None, last_result]
            changes = zip(
                bucket_ids[is_change].tolist(),
                old.drop_null().to_pylist(),
                new.drop_null().to_pylist(),
            )
            change_buckets = np.append(current_id or 0, bucket_ids[is_change])
            for bucket_id, prev_signature, signature in changes:
                if bucket_id != current_id:
                    bucket, current_id = new_bucket(), bucket_id
                    bucket.label(prev_signature)
                results.append(bucket.label(signature))
            buckets_seen = buckets_seen + is_first.sum()
            last_result = results[-1]
            change_idx = np.cumsum(is_change)
            yield pa.array(results, result_type).take(
                np.where(change_buckets[change_idx] == bucket_ids, change_idx + 1, 0)
            )

    return F.arrow_udf(
        track_changes, "template string, slot int, turned boolean"
    ).asNondeterministic()


def _scan_buckets(
    lines: DataFrame,
    new_bucket: Callable[[], _Bucket],
    by_slice: bool = False,
    bucket: Sequence[str] = tuple(BUCKET_KEYS),
) -> DataFrame:
    """Label the lines of each bucket or slice in order. ``turned`` flags lines that created or changed a template."""
    keys, order = (
        ([*bucket, "slice"], [*LINE_ORDER, "own"]) if by_slice else (bucket, LINE_ORDER)
    )
    # A leading hash lets the sort distinguish most buckets without comparing strings.
    prev_signature = F.lag("signature").over(
        Window.partitionBy("_hash", *keys).orderBy(*order)
    )
    lagged = lines.withColumn("_hash", F.xxhash64(*keys)).withColumn(
        "_before", prev_signature
    )
    change_cols = (
        F.when(F.col("signature") != F.col("_before"), F.col(name))
        for name in ("_before", "signature")
    )
    outcome = _make_change_tracker(new_bucket)(F.isnull("_before"), *change_cols)
    labelled = lagged.sortWithinPartitions("_hash", *keys, *order).withColumn(
        "_outcome", outcome
    )
    return labelled.selectExpr(
        *lines.columns,
        "nvl(_outcome.template, signature) as template",
        "if(_outcome.template is null, 0, _outcome.slot) as slot",
        "_before is null or signature <> _before and _outcome.turned as turned",
    )


def _scan_skewed_buckets(
    heavy: DataFrame, new_bucket: Callable[[], _Bucket]
) -> DataFrame:
    """Label skewed buckets in salted slices, with the same result as a sequential scan of each bucket.

    A line updates its bucket's state if it creates or generalizes a template. Regardless of the line count, there are
    at most capacity times token count such updates, and a slice that receives all of them goes through the same
    states as the whole bucket. Updates are found iteratively, starting with the earliest lines. A line that still
    updates its own slice is a candidate for the next pass, and a bucket with no candidates has converged. The
    earliest candidate is always a real update, so every pass makes progress.
    """
    lines = candidates = salt_into_slices(heavy)
    updates, converged = lines.limit(0), []
    while True:
        earliest = top_n_per_group(
            candidates, BUCKET_KEYS, LINE_ORDER, _SUSPECTS_PER_PASS
        ).select(updates.columns)
        updates = materialize(
            _scan_buckets(updates.union(earliest), new_bucket)
            .filter("turned")
            .select(updates.columns)
        )
        combined = lines.selectExpr("*", "true as own").unionByName(
            replicate_to_slices(updates).selectExpr("*", "false as own")
        )
        labelled = materialize(
            _scan_buckets(combined, new_bucket, by_slice=True).filter("own")
        )
        candidates = labelled.filter("turned")
        if candidates.isEmpty():
            return reduce(DataFrame.unionByName, converged, labelled)
        pending_buckets = materialize(candidates.select(BUCKET_KEYS).distinct())
        converged.append(labelled.join(pending_buckets, BUCKET_KEYS, "anti"))
        lines = labelled.join(pending_buckets, BUCKET_KEYS, "semi").select(
            lines.columns
        )
        updates = updates.join(pending_buckets, BUCKET_KEYS, "semi")


def label_lines(
    lines: DataFrame,
    similarity: float = SIMILARITY_THRESHOLD,
    capacity: int = MAX_TEMPLATES_PER_BUCKET,
    run_sizes: DataFrame | None = None,
) -> DataFrame:
    """Add each line's ``template`` and ``template_id`` as of its position in the scan. Requires a ``run_end`` column.

    ``slot`` identifies a template within its bucket; it is null for an unmatched line whose bucket was full. Pass
    ``run_sizes`` with a precomputed line ``count`` per run to save one scan of the input. Masking is skipped if
    the ``signature`` column already exists.
    """
    new_bucket = partial(_Bucket, similarity, capacity)
    scan = partial(_scan_buckets, new_bucket=new_bucket)
    scan_slices = partial(_scan_skewed_buckets, new_bucket=new_bucket)

    def scan_skewed_runs(df: DataFrame) -> DataFrame:
        return (
            split_skewed_groups(materialize(df.drop("slices")), BUCKET_KEYS)
            .map(scan, scan_slices)
            .union()
        )

    # Check for skew by run before checking by bucket, since counting runs avoids the expensive masking step.
    runs = split_skewed_groups(lines, RUN_KEYS, sizes=run_sizes)
    masked = runs if "signature" in lines.columns else runs.map(with_signature)
    masked = masked.map(lambda df: df.withColumns(get_shape_columns("signature")))
    labelled = masked.map(scan, scan_skewed_runs).union().drop("turned")
    is_empty = F.col("message") == ""
    return labelled.withColumns(
        {
            "template_id": F.when(is_empty, "empty").otherwise(short_hash("template")),
            "template": F.when(is_empty, "<empty>").otherwise(F.col("template")),
        }
    )


def _label_for_counting(
    lines: DataFrame, run_sizes: DataFrame | None = None
) -> DataFrame:
    """Return labelled, non-empty lines. ``copies`` is the number of lines a row represents and defaults to 1."""
    copies_expr = "copies" if "copies" in lines.columns else "1 as copies"
    optional_cols = {"signature"} & set(lines.columns)
    projected = lines.selectExpr(*RUN_KEYS, *LINE_ORDER, copies_expr, *optional_cols)
    return label_lines(projected, run_sizes=run_sizes).filter("message <> ''")


def count_templates(lines: DataFrame, run_sizes: DataFrame | None = None) -> DataFrame:
    """Aggregate ``line_count``, ``first_line`` and ``container_list`` per run and template assigned during the scan.

    Containers are listed in order of first appearance. The result is partitioned by host and template, so tracking
    a template across runs needs no further shuffle.
    """
    tasks = 1 if run_sizes is None else choose_partition_count(lines, run_sizes)
    return _count_labelled(_label_for_counting(lines, run_sizes), tasks=tasks)


def count_templates_by_version(
    lines: DataFrame, version_keys: Sequence[str]
) -> DataFrame:
    """Count templates like ``count_templates``, mining each version of a non-skewed run independently.

    ``lines`` must be partitioned by run and have the signature and shape columns. Only the counts are shuffled.
    """
    labelled = _scan_buckets(
        lines,
        partial(_Bucket, SIMILARITY_THRESHOLD, MAX_TEMPLATES_PER_BUCKET),
        bucket=[*BUCKET_KEYS, *version_keys],
    )
    return _count_labelled(
        labelled.filter("message <> ''").withColumn("copies", F.lit(1)), *version_keys
    )


def _count_labelled(
    labelled: DataFrame, *version_keys: str, tasks: int = 1
) -> DataFrame:
    def group_with_hash(df: DataFrame, *keys: str) -> GroupedData:
        # These aggregations are sort-based, and a leading hash speeds up the sort.
        return df.groupBy(
            F.xxhash64(*keys, *RUN_KEYS, *version_keys).alias("_hash"),
            *keys,
            *RUN_KEYS,
            *version_keys,
        )

    per_container = group_with_hash(labelled, "template", "container").agg(
        F.sum("copies").alias("line_count"),
        F.min(F.struct(*LINE_ORDER)).alias("first_line"),
    )
    with_ids = per_container.drop("_hash").withColumn(
        "template_id", short_hash("template")
    )
    # With fewer partitions than spark.sql.shuffle.partitions, a join on these keys would shuffle the counts again.
    is_large = tasks > int(
        with_ids.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = (
        with_ids.repartition(tasks, "host", "template_id")
        if is_large
        else with_ids.repartition("host", "template_id")
    )
    counts = group_with_hash(repartitioned, "template_id").agg(
        F.sum("line_count").alias("line_count"),
        F.min(F.col("first_line").withField("template", F.col("template"))).alias(
            "first_line"
        ),
        F.expr(
            "sort_array(collect_list(struct(first_line.ts_ns, container))).container as container_list"
        ),
    )
    return counts.selectExpr(
        "* except (_hash)",
        "first_line.template",
        "first_line.message as sample_line",
        "concat_ws(',', container_list) as containers",
    )


def get_final_templates(lines: DataFrame) -> DataFrame:
    """Return each run's final templates with their total line counts, numbered in creation order.

    Unmatched lines from full buckets are counted under ``cluster_no`` 0, which has no template.
    """
    labelled = _label_for_counting(lines)
    assignment = F.struct(*LINE_ORDER, "template")
    cluster = F.expr(
        f"if(slot is null, null, struct({', '.join(SHAPE_COLUMNS)}, slot)) as cluster"
    )
    clusters = labelled.groupBy(*RUN_KEYS, cluster).agg(
        F.sum("copies").alias("line_count"),
        F.min(assignment).alias("founder"),
        F.max(F.when(F.isnotnull("slot"), assignment))["template"].alias("template"),
    )
    numbered = with_row_numbers(
        clusters,
        RUN_KEYS,
        floor_div("founder.ts_ns", NANOS_PER_SECOND),
        ["founder"],
        counted="cluster is not null",
    )
    return numbered.select(
        *RUN_KEYS,
        F.expr("int(if(cluster is null, 0, place)) as cluster_no"),
        short_hash("template").alias("template_id"),
        "template",
        "line_count",
    )


def sign_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines and add the ``signature`` column."""
    return with_signature(lines.filter("message <> ''"))


def count_signatures(lines: DataFrame) -> DataFrame:
    """Return the line count, distinct host count and first timestamp of each signature across all hosts."""
    counts = (
        sign_lines(lines)
        .groupBy("signature")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("host").alias("hosts"),
            F.min("ts_ns").alias("first_ts_ns"),
        )
    )
    return counts.withColumns(
        {"signature_id": short_hash("signature"), **get_shape_columns("signature")}
    )
