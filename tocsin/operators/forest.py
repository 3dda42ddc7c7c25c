"""Isolation forests on DataFrames: one per group, or one saved model for a whole table.

Each of a forest's 100 trees samples 256 rows, which together form its sample pool. The sample depends only on a
group's feature vectors and their counts. A group therefore gets identical scores on the light path (fitted and scored
in one task) and the heavy path (aggregated and scored in parallel). Features must be numeric and non-null.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tocsin.operators.isolation import (
    CONTAMINATION,
    SCORE_DECIMALS,
    TREE_SAMPLE_SIZE,
    NUM_TREES,
    Forest,
    deduplicate_points,
    fit_forest,
    score_points,
)
from tocsin.operators.skew import SkewSplit, replicate_to_slices, salt_into_slices
from tocsin.scratch import materialize
from tocsin.sinks.tables import SnapshotTable

_SAMPLE_POOL_ROWS = NUM_TREES * TREE_SAMPLE_SIZE
FOREST_SCHEMA = "feature array<bigint>, cut array<double>, depth array<double>"
_MODEL_SCHEMA = f"features array<string>, cutoff double, {FOREST_SCHEMA}"


def _to_feature_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float)


def _forest_to_columns(forest: Forest) -> dict[str, list[np.ndarray]]:
    return {name: [values] for name, values in forest._asdict().items()}


def _forest_from_table(table: pa.Table) -> Forest:
    return Forest(*(table[name][0].values.to_numpy() for name in Forest._fields))


def _extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    return StructType(df.schema.fields + StructType.fromDDL(extra_ddl).fields)


def _append_arrow_columns(group: pa.Table, **columns: Sequence) -> pa.Table:
    """Append columns and cast timestamps to UTC: Spark sends them in the session time zone but only accepts UTC back."""
    utc = pa.timestamp("us", "UTC")
    existing_columns = [
        column.cast(utc) if getattr(column.type, "tz", None) else column
        for column in group.columns
    ]
    return pa.table(
        [*existing_columns, *columns.values()], [*group.column_names, *columns]
    )


def _sort_group(group: pa.Table, order_by: Sequence[str]) -> pa.Table:
    return (
        group.sort_by([(name, "ascending") for name in order_by]) if order_by else group
    )


def _quantile_level(contamination: float) -> float:
    if not 0 < contamination <= 0.5:
        raise ValueError(
            f"contamination must be above 0 and at most 0.5, not {contamination}"
        )
    return 1 - contamination


def _rounding(features: list[str]) -> Column:
    """Hash a feature vector to a value in [0, 1) that decides whether its share of the pool is rounded up or down.

    This gives every row the same sampling probability, regardless of input order and partitioning.
    """
    return F.pmod(F.xxhash64(*features), F.lit(2**30)) / 2**30


def _fit_forests(vectors: DataFrame, keys: list[str], features: list[str]) -> DataFrame:
    """Fit a forest on each group's distinct feature vectors, weighted by ``count``, and return one row per group."""
    totals = materialize(vectors.groupBy(*keys).agg(F.sum("count").alias("total")))
    sample_count = F.floor(
        F.col("count") / F.col("total") * _SAMPLE_POOL_ROWS + _rounding(features)
    )
    pool = vectors.join(totals, keys).select(
        *keys, *features, F.least("count", sample_count).alias("copies")
    )

    def fit(group: pa.Table) -> pa.Table:
        points, inverse = deduplicate_points(
            _to_feature_matrix(group.select(features).columns)
        )
        forest = fit_forest(
            points, np.bincount(inverse, group["copies"].to_numpy()).astype(int)
        )
        return _append_arrow_columns(
            group.select(keys)[:1], **_forest_to_columns(forest)
        )

    return (
        pool.filter("copies > 0")
        .groupBy(*keys)
        .applyInArrow(fit, _extend_schema(pool.select(*keys), FOREST_SCHEMA))
    )


def _score_light_groups(
    df: DataFrame,
    keys: list[str],
    features: list[str],
    quantile: float,
    order_by: list[str],
) -> DataFrame:
    def fit_and_score(group: pa.Table) -> pa.Table:
        group = _sort_group(group, order_by)
        points, inverse = deduplicate_points(
            _to_feature_matrix(group.select(features).columns)
        )
        counts = np.bincount(inverse)
        rounding_draws = np.empty(len(points))
        rounding_draws[inverse] = group["_rounding"].to_numpy()
        sample_counts = np.minimum(
            counts,
            (counts / len(group) * _SAMPLE_POOL_ROWS + rounding_draws).astype(int),
        )
        scores = score_points(
            fit_forest(points[sample_counts > 0], sample_counts[sample_counts > 0]),
            points,
        )[inverse]
        cutoffs = np.full(len(scores), np.quantile(scores, quantile))
        return _append_arrow_columns(
            group.drop_columns("_rounding"), score=scores, cutoff=cutoffs
        )

    groups = df.withColumn("_rounding", _rounding(features)).groupBy(*keys)
    return groups.applyInArrow(
        fit_and_score, _extend_schema(df, "score double, cutoff double")
    )


def _score_heavy_groups(
    df: DataFrame,
    keys: list[str],
    features: list[str],
    quantile: float,
    order_by: list[str],
) -> DataFrame:
    def score(group_slice: pa.Table, forest_table: pa.Table) -> pa.Table:
        group_slice = _sort_group(group_slice, order_by)
        points, inverse = deduplicate_points(
            _to_feature_matrix(group_slice.select(features).columns)
        )
        return _append_arrow_columns(
            group_slice,
            score=score_points(_forest_from_table(forest_table), points)[inverse],
        )

    df = salt_into_slices(df)
    slice_keys = [*keys, "slice"]
    vectors = materialize(df.groupBy(*keys, "slices", *features).count())
    forests = replicate_to_slices(_fit_forests(vectors, [*keys, "slices"], features))
    cogrouped = df.groupBy(*slice_keys).cogroup(forests.groupBy(*slice_keys))
    scored = materialize(
        cogrouped.applyInArrow(score, _extend_schema(df, "score double"))
    )
    return scored.join(
        materialize(
            scored.groupBy(*keys).agg(F.percentile("score", quantile).alias("cutoff"))
        ),
        keys,
    )


def _with_anomaly_flag(scored: DataFrame) -> DataFrame:
    return scored.selectExpr(
        "*",
        "score > cutoff as is_anomaly",
        "if(score > cutoff, -1, 1) as anomaly_score",
    )


def score_groups(
    groups: SkewSplit,
    features: Sequence[str],
    contamination: float = CONTAMINATION,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Fit an isolation forest per group and flag the group's anomalous rows.

    Adds ``score``, the group's ``cutoff`` (the ``1 - contamination`` quantile of its scores), ``is_anomaly`` for a
    score strictly above the cutoff, and ``anomaly_score``, which is -1 for anomalies and 1 otherwise.

    Each light group, and each slice of a heavy one, is sorted by the ``order_by`` columns while it is in memory for
    scoring. Unlike sorting the result, this never spills.
    """
    args = groups.keys, list(features), _quantile_level(contamination), list(order_by)
    scored = groups.map(
        lambda df: _score_light_groups(df, *args),
        lambda df: _score_heavy_groups(df, *args),
    )
    return _with_anomaly_flag(scored.union())


def score_weighted_vectors(
    vectors: DataFrame, forests: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Add a ``score`` to distinct feature vectors, dropping groups without a forest. Each group runs in one task."""

    def score(group: pa.Table, forest_table: pa.Table) -> pa.Table:
        if not forest_table.num_rows:
            return _append_arrow_columns(group[:0], score=np.zeros(0))
        return _append_arrow_columns(
            group,
            score=score_points(
                _forest_from_table(forest_table),
                _to_feature_matrix(group.select(features).columns),
            ),
        )

    cogrouped = vectors.groupBy(*keys).cogroup(
        forests.select(*keys, *Forest._fields).groupBy(*keys)
    )
    return cogrouped.applyInArrow(score, _extend_schema(vectors, "score double"))


def fit_weighted_vectors(
    vectors: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    contamination: float = CONTAMINATION,
) -> DataFrame:
    """Fit each group's forest and exact ``cutoff`` from its distinct feature vectors, weighted by ``count``."""
    forests = materialize(_fit_forests(vectors, list(keys), list(features)))
    cutoff = F.percentile(
        "score", _quantile_level(contamination), F.col("count")
    ).alias("cutoff")
    return forests.join(
        score_weighted_vectors(vectors, forests, keys, features)
        .groupBy(*keys)
        .agg(cutoff),
        list(keys),
    )


def _score_column(forest: Forest, features: Sequence[str]) -> Column:
    @F.arrow_udf("double")
    def forest_score(*columns: pa.Array) -> pa.Array:
        points, inverse = deduplicate_points(_to_feature_matrix(columns))
        return pa.array(score_points(forest, points)[inverse])

    return forest_score(*features)


@dataclass(frozen=True)
class ForestModel:
    """A fitted forest with its feature names and cutoff. At most 600 KB, regardless of training set size."""

    features: list[str]
    cutoff: float
    forest: Forest

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        contamination: float = CONTAMINATION,
        interpolate: bool = True,
    ) -> ForestModel:
        """Fit a model on a whole table. A model fitted on empty input flags nothing.

        The cutoff is an exact percentile over all rows. Without ``interpolate`` it is an observed score, so the
        flagged fraction never exceeds ``contamination``, even for a small table.
        """
        features = list(features)
        quantile = _quantile_level(contamination)
        vectors = materialize(
            df.groupBy(*features).count().withColumn("whole_table", F.lit(True))
        )
        forest_table = _fit_forests(vectors, ["whole_table"], features).toArrow()
        if not forest_table.num_rows:
            return cls(
                features,
                1.0,
                fit_forest(np.zeros((1, len(features))), np.ones(1, dtype=int)),
            )
        if not interpolate:
            row_count = vectors.agg(F.sum("count")).first()[0]
            quantile = (math.ceil(quantile * row_count) - 1) / max(row_count - 1, 1)
        forest = _forest_from_table(forest_table)
        scored = vectors.select(_score_column(forest, features).alias("score"), "count")
        cutoff = scored.agg(F.percentile("score", quantile, F.col("count"))).first()[0]
        return cls(
            features, cutoff if interpolate else round(cutoff, SCORE_DECIMALS), forest
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        """Load the latest model saved to ``path``."""
        saved = SnapshotTable(spark, path, _MODEL_SCHEMA).read().toArrow()
        if not saved.num_rows:
            raise FileNotFoundError(f"no model has been saved to {path}")
        return cls(
            saved["features"][0].as_py(),
            saved["cutoff"][0].as_py(),
            _forest_from_table(saved),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        row = pa.table(
            {"features": [self.features], "cutoff": [self.cutoff]}
            | _forest_to_columns(self.forest)
        )
        SnapshotTable(spark, path).replace(spark.createDataFrame(row, _MODEL_SCHEMA))

    def score(self, df: DataFrame) -> DataFrame:
        """Add the same columns as ``score_groups`` to a batch or streaming DataFrame, without a shuffle."""
        score_columns = {
            "score": _score_column(self.forest, self.features),
            "cutoff": F.lit(self.cutoff),
        }
        return _with_anomaly_flag(df.withColumns(score_columns))
