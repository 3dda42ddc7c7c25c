"""Track log templates with a stable identity across runs, even as they generalize or merge.

Each host's dictionary grows using the merge logic of ``operators.dictionary``. A group's key is its ``founder``, the
signature of its earliest line. When groups merge, the oldest founder is retained and their baselines are summed.

Shapes are independent, so each (host, shape) bucket is processed separately. A bucket with very many signatures is
first merged within each run, in parallel, and then partitioned by ``family``, the template it eventually merges into.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial, reduce
from itertools import batched, chain, groupby
from operator import add, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.functions.signatures import (
    SHAPE_COLUMNS,
    SIMILARITY_THRESHOLD,
    WILDCARD,
    get_shape_columns,
)
from tocsin.operators.baselines import BaselineRule
from tocsin.operators.dictionary import MAX_TEMPLATES_PER_BLOCK, build_dictionary
from tocsin.operators.log_lines import RUN_KEYS
from tocsin.operators.skew import get_max_group_rows, split_skewed_groups
from tocsin.operators.templates import sign_lines
from tocsin.scratch import materialize

BUCKET_KEYS = ["host", *SHAPE_COLUMNS]

_STEP_SCHEMA = (
    "host string, run bigint, founder string, template string, parents int, line_count bigint, avg_before double, "
    "avg_after double, outcome string, first_ns bigint, alerted bigint, absorbed array<string>"
)
_ENTRY_COLUMNS = [
    "run",
    "first_ns",
    "founder",
    "template",
    "line_count",
    "avg_count",
    "alerted",
]


def count_run_signatures(lines: DataFrame) -> DataFrame:
    """Aggregate lines with a ``run_end`` into one group per run and signature, with ``line_count`` and ``first_ns``."""
    counts = sign_lines(lines).groupBy(*RUN_KEYS, F.col("signature").alias("founder"))
    counts = counts.agg(
        F.count("*").alias("line_count"), F.min("ts_ns").alias("first_ns")
    )
    return counts.withColumns(
        {"template": F.col("founder"), **get_shape_columns("founder")}
    )


def trace_template_groups(
    counts: DataFrame, saved_groups: DataFrame, rule: BaselineRule = BaselineRule()
) -> DataFrame:
    """Apply ``count_run_signatures`` output to ``saved_groups``, returning one row per run and group with lines in it.

    Saved groups have a ``founder``, its ``first_ns``, a ``template``, an ``avg_count``, and ``alerted``, the last alert
    time in epoch microseconds. Each output row holds the same state after its run. ``parents`` counts the existing
    groups merged into it, and ``absorbed`` lists their superseded founders.
    """
    entries = counts.withColumn("run", F.unix_micros("run_end")).unionByName(
        saved_groups, allowMissingColumns=True
    )
    entries = entries.select(*BUCKET_KEYS, *_ENTRY_COLUMNS)
    limit = min(MAX_TEMPLATES_PER_BLOCK, get_max_group_rows(counts))
    sizes = entries.groupBy(*BUCKET_KEYS).agg(
        F.count_distinct("founder").alias("count")
    )
    buckets = split_skewed_groups(entries, BUCKET_KEYS, limit, sizes).map(
        lambda light: light.withColumn("family", F.lit("")), _partition_into_families
    )
    schema = StructType.fromDDL(_STEP_SCHEMA)

    def trace_partitions(df: DataFrame) -> DataFrame:
        sorted_df = df.sortWithinPartitions(*BUCKET_KEYS, "family", "run")
        return sorted_df.mapInArrow(
            partial(_trace_families, rule, to_arrow_schema(schema)), schema
        )

    return (
        buckets.map(trace_partitions)
        .union()
        .selectExpr("host", "timestamp_micros(run) as run_end", "* except (host, run)")
    )


def _partition_into_families(heavy: DataFrame) -> DataFrame:
    """Merge each run's signatures, then assign and repartition by ``family``. Entries never merge across families."""
    run_groups = _merge_within_scope(
        heavy.where("run is not null"), "host", "run"
    ).groupBy(*BUCKET_KEYS, "run", "merged")
    run_groups = run_groups.agg(
        F.min(F.struct("first_ns", "founder")).alias("first"),
        F.sum("line_count").alias("line_count"),
    )
    run_groups = run_groups.selectExpr(
        *BUCKET_KEYS, "run", "first.*", "merged as template", "line_count"
    )
    entries = run_groups.unionByName(
        heavy.where("run is null").drop("slices"), allowMissingColumns=True
    )
    return (
        _merge_within_scope(entries, "host")
        .withColumnRenamed("merged", "family")
        .repartition(*BUCKET_KEYS, "family")
    )


def _merge_within_scope(entries: DataFrame, *scope_keys: str) -> DataFrame:
    """Add ``merged``, the template each ``template`` merges into. A first-token prefix prevents cross-scope merges."""
    scope_prefix = F.hex(F.to_json(F.struct(*scope_keys)))
    prefixed = materialize(
        entries.withColumn("signature", F.concat_ws(":", scope_prefix, "template"))
    )
    dictionary = build_dictionary(
        prefixed.groupBy("signature").agg(F.count("*").alias("line_count"))
    )
    merged = dictionary.selectExpr(
        "signature", "substring(template, instr(template, ':') + 1) as merged"
    )
    return prefixed.join(merged, "signature").drop("signature")


@dataclass(eq=False)
class _TemplateGroup:
    """A group of merged templates. ``parents`` holds ``(age, average, alerted)`` for its groups from earlier runs."""

    age: tuple[int, str]
    tokens: list[str]
    line_count: int = 0
    parents: list[tuple] = field(default_factory=list)


class _TemplateFamily:
    """Groups of one shape that cannot merge further, with an inverted index from (position, token) to groups."""

    def __init__(self):
        self._groups: set[_TemplateGroup] = set()
        self._holders: dict[tuple[int, str], set[_TemplateGroup]] = defaultdict(set)

    def insert(self, group: _TemplateGroup) -> None:
        self._groups.add(group)
        for index_key in enumerate(group.tokens):
            self._holders[index_key].add(group)

    def merge(self, group: _TemplateGroup) -> list[_TemplateGroup]:
        """Merge similar groups into ``group`` until none remain, then insert it. Return the absorbed groups."""
        absorbed = []
        while similar := self._similar(group.tokens):
            for other in similar:
                self._groups.remove(other)
                for index_key in enumerate(other.tokens):
                    self._holders[index_key].remove(other)
                group.tokens = [
                    left if left == right else WILDCARD
                    for left, right in zip(group.tokens, other.tokens)
                ]
                group.age, group.line_count = (
                    min(group.age, other.age),
                    group.line_count + other.line_count,
                )
                group.parents += other.parents
            absorbed += similar
        self.insert(group)
        return absorbed

    def _similar(self, tokens: list[str]) -> list[_TemplateGroup]:
        literals = [
            (pos, token)
            for pos, token in enumerate(tokens)
            if pos and token != WILDCARD
        ]
        implicit_matches = len(tokens) - len(literals)
        if not self._groups or implicit_matches / len(tokens) >= SIMILARITY_THRESHOLD:
            return list(self._groups)
        postings = (
            self._holders.get((pos, term), ())
            for pos, token in literals
            for term in (token, WILDCARD)
        )
        return [
            group
            for group, matches in Counter(chain(*postings)).items()
            if (implicit_matches + matches) / len(tokens) >= SIMILARITY_THRESHOLD
        ]


def _trace_family(
    rule: BaselineRule, host: str, entries: Iterable[tuple]
) -> Iterator[tuple]:
    family = _TemplateFamily()
    for run, run_entries in groupby(entries, itemgetter(0)):
        updated_groups = set()
        for (
            _,
            first_ns,
            founder,
            template,
            line_count,
            avg_count,
            alerted,
        ) in run_entries:
            group = _TemplateGroup(
                (first_ns, founder), template.split(" "), line_count or 0
            )
            if run is None:
                group.parents.append((group.age, avg_count, alerted))
                family.insert(group)
            else:
                updated_groups.difference_update(family.merge(group))
                updated_groups.add(group)
        for group in updated_groups:
            (first_ns, founder), parents, count = (
                group.age,
                sorted(group.parents),
                group.line_count,
            )
            avg_before = reduce(add, map(itemgetter(1), parents)) if parents else None
            alerted = max(
                {alerted_at for _, _, alerted_at in parents} - {None}, default=None
            )
            outcome, avg_after, alerted = rule.step(run, count, avg_before, alerted)
            absorbed = [
                parent_founder
                for (_, parent_founder), _, _ in parents
                if parent_founder != founder
            ]
            baseline = len(parents), count, avg_before, avg_after, outcome
            yield host, run, founder, " ".join(
                group.tokens
            ), *baseline, first_ns, alerted, absorbed
            group.parents, group.line_count = [(group.age, avg_after, alerted)], 0


def _trace_families(
    rule: BaselineRule, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Trace each family by streaming its entries. Only one Arrow batch and one family's groups are held in memory."""

    def iter_rows(batch: pa.RecordBatch, columns: list[str]) -> Iterator[tuple]:
        return zip(*(batch[column].to_pylist() for column in columns))

    entries = chain.from_iterable(
        zip(
            iter_rows(batch, [*BUCKET_KEYS, "family"]), iter_rows(batch, _ENTRY_COLUMNS)
        )
        for batch in batches
    )
    families = (
        _trace_family(rule, key[0], map(itemgetter(1), rows))
        for key, rows in groupby(entries, itemgetter(0))
    )
    for steps in batched(chain.from_iterable(families), 10_000):
        yield pa.record_batch(list(map(list, zip(*steps))), schema=schema)
