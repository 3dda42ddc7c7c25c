"""Anomaly scoring with periodically refitted isolation forests, so that the baseline adapts to drift in the logs.

The only training state is a count per period and feature vector. These counts merge exactly and the basic features
have low cardinality, so each window's forest and exact cutoff can be computed without retaining any log lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import HOUR, floor_div
from tocsin.operators.forest import (
    FOREST_SCHEMA,
    fit_weighted_vectors,
    score_weighted_vectors,
)
from tocsin.operators.isolation import CONTAMINATION
from tocsin.operators.log_anomalies import BASIC_FEATURES, with_basic_features
from tocsin.operators.log_lines import CONTAINER_KEYS, clean_lines
from tocsin.scratch import materialize, scratch_scope
from tocsin.sinks.tables import AppendTable, SnapshotTable, write_in_parallel
from tocsin.streaming.feeds import Feed, FeedWatermark
from tocsin.streaming.service import StreamingService

REFIT_SECONDS = 900

_MODEL_KEY = ["model_at"]
_VECTOR_COLUMNS = [*_MODEL_KEY, *BASIC_FEATURES]
_VECTOR_SCHEMA = "message_length int, level_score int, model_at timestamp"
_LINE_SCHEMA = f"host string, container string, ts_ns bigint, received_at timestamp, message string, {_VECTOR_SCHEMA}"

# Predictions for this many vectors take about 50 MB. Broadcasting them avoids shuffling all the log lines.
_MAX_BROADCAST_VECTORS = 500_000


def _merge_vector_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*_VECTOR_COLUMNS).agg(F.sum("count").alias("count"))


class PeriodicRefitScorer:
    """Scores each line with a forest trained on the ``lookback_seconds`` before the period in which it was received.

    Lines are written to ``scored_lines`` and every forest to ``models``. A line is buffered only until its training
    window is complete.
    """

    def __init__(
        self,
        service: StreamingService,
        feed: Feed,
        refit_seconds: int = REFIT_SECONDS,
        lookback_seconds: int = HOUR,
        contamination: float = CONTAMINATION,
    ):
        if (
            not 0 < refit_seconds <= lookback_seconds
            or lookback_seconds % refit_seconds
        ):
            raise ValueError(
                "the lookback must be a positive multiple of the refit interval"
            )
        spark, output = service.spark, service.output
        self._period = refit_seconds
        self._lookback = lookback_seconds
        self._contamination = contamination
        scored_schema = f"{_LINE_SCHEMA}, window_lines bigint, score double, cutoff double, is_anomaly boolean"
        model_schema = (
            f"model_at timestamp, window_lines bigint, cutoff double, {FOREST_SCHEMA}"
        )
        self._scored = AppendTable(spark, f"{output}/scored_lines", scored_schema)
        self.models = AppendTable(spark, f"{output}/models", model_schema)
        self._marked = AppendTable(
            spark, f"{output}/marked", "model_at timestamp, lines bigint, marked bigint"
        )
        self._counts = SnapshotTable(
            spark, f"{output}/vector_counts", f"{_VECTOR_SCHEMA}, count bigint"
        )
        self._waiting = SnapshotTable(spark, f"{output}/waiting_lines", _LINE_SCHEMA)
        self._clock = FeedWatermark(spark, f"{output}/feed_clock", feed)
        service.each_batch(feed.rows_and_heartbeats, "scoring", self._take)

    def read(self) -> DataFrame:
        """Return all scored lines."""
        return self._scored.read()

    def marked_shares(self) -> DataFrame:
        """Return each model's number of scored ``lines``, anomaly count (``marked``) and anomaly rate (``share``)."""
        totals_df = (
            self._marked.read()
            .groupBy(*_MODEL_KEY)
            .agg(*(F.sum(name).alias(name) for name in ("lines", "marked")))
        )
        return totals_df.withColumn("share", F.expr("marked / lines"))

    @scratch_scope()
    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Aggregate the lines into vector counts and score those first, so that each line is written only once."""
        spark = self._scored.spark
        period_start = (
            floor_div("unix_seconds(received_at)", self._period) * self._period
        )
        incoming_df = clean_lines(batch_df, "received_at", "heartbeat")
        incoming_df = with_basic_features(
            incoming_df.select(
                *CONTAINER_KEYS, "ts_ns", "received_at", "message", "heartbeat"
            )
        )
        incoming_df = incoming_df.withColumn(
            "model_at", F.timestamp_seconds(period_start)
        )
        # Every scan of a micro-batch reads all its columns, so reuse this aggregate to advance the watermark.
        agg_exprs = F.count("*").alias("count"), F.max("received_at").alias(
            "received_at"
        )
        batch_counts_df = materialize(
            incoming_df.groupBy(*_VECTOR_COLUMNS, "heartbeat").agg(*agg_exprs), spark
        )
        is_due = F.unix_micros("model_at") <= F.lit(
            self._clock.advance(batch_counts_df, batch_id)
        )
        new_counts_df = batch_counts_df.filter("heartbeat is null").select(
            *_VECTOR_COLUMNS, "count"
        )
        pending_df = self._waiting.read(before=batch_id)
        lines_df = (
            incoming_df.filter("heartbeat is null")
            .drop("heartbeat")
            .unionByName(pending_df)
        )
        vectors_df = new_counts_df.unionByName(
            pending_df.groupBy(*_VECTOR_COLUMNS).count()
        )

        counts_df = materialize(
            _merge_vector_counts(
                new_counts_df.unionByName(self._counts.read(before=batch_id))
            )
        )
        latest_due_period = (
            counts_df.filter(is_due).agg(F.unix_seconds(F.max("model_at"))).scalar()
        )
        retained_df = counts_df.filter(
            F.coalesce(
                F.unix_seconds("model_at") >= latest_due_period - self._lookback,
                F.lit(True),
            )
        )

        def write_pending_lines() -> None:
            still_pending_df = (
                lines_df.limit(0)
                if vectors_df.filter(~is_due).isEmpty()
                else lines_df.filter(~is_due)
            )
            self._waiting.replace(still_pending_df, batch_id)

        write_in_parallel(
            spark,
            lambda: self._counts.replace(retained_df, batch_id),
            write_pending_lines,
            lambda: self._score(
                lines_df.filter(is_due),
                materialize(_merge_vector_counts(vectors_df.filter(is_due))),
                counts_df,
                batch_id,
            ),
        )

    def _score(
        self,
        lines_df: DataFrame,
        vectors_df: DataFrame,
        counts_df: DataFrame,
        batch_id: int,
    ) -> None:
        if not (num_vectors := vectors_df.count()):
            return
        models_df = self._models_for(
            vectors_df.select(_MODEL_KEY).distinct(), counts_df, batch_id
        )
        scores_df = score_weighted_vectors(
            vectors_df.select(_VECTOR_COLUMNS),
            models_df.filter("cutoff is not null"),
            _MODEL_KEY,
            BASIC_FEATURES,
        )
        predictions_df = vectors_df.join(
            models_df.select(*_MODEL_KEY, "window_lines", "cutoff"), _MODEL_KEY
        ).join(scores_df, _VECTOR_COLUMNS, "left")
        predictions_df = materialize(
            predictions_df.withColumn(
                "is_anomaly", F.expr("nvl(score > cutoff, false)")
            )
        )
        lookup_df = (
            F.broadcast(predictions_df)
            if num_vectors <= _MAX_BROADCAST_VECTORS
            else predictions_df
        )
        agg_exprs = F.expr("sum(count) as lines"), F.expr(
            "sum(if(is_anomaly, count, 0)) as marked"
        )
        write_in_parallel(
            self._scored.spark,
            lambda: self._scored.append(
                lines_df.join(lookup_df.drop("count"), _VECTOR_COLUMNS), batch_id
            ),
            lambda: self._marked.append(
                predictions_df.groupBy(*_MODEL_KEY).agg(*agg_exprs), batch_id
            ),
        )

    def _models_for(
        self, model_keys_df: DataFrame, counts_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Load the requested models, fitting and saving any that are missing. The latest saved batch usually suffices."""
        saved_df = self.models.read_latest(before=batch_id)
        may_exist = F.unix_micros("model_at") <= F.lit(self._clock.before(batch_id))
        if (
            not model_keys_df.filter(may_exist)
            .join(saved_df, _MODEL_KEY, "anti")
            .isEmpty()
        ):
            saved_df = self.models.read_before(batch_id)
        if not (
            missing_df := materialize(model_keys_df.join(saved_df, _MODEL_KEY, "anti"))
        ).isEmpty():
            period_start_sql = "unix_seconds(model_at)"
            model_times_sql = f"transform(sequence({self._period}, {self._lookback}, {self._period}), later -> {period_start_sql} + later)"
            windows_df = counts_df.withColumn(
                "model_at", F.explode(F.expr(model_times_sql))
            )
            windows_df = windows_df.withColumn(
                "model_at", F.timestamp_seconds("model_at")
            ).join(missing_df, _MODEL_KEY)
            windows_df = materialize(_merge_vector_counts(windows_df))
            window_sizes_df = windows_df.groupBy(*_MODEL_KEY).agg(
                F.sum("count").alias("window_lines")
            )
            training_df = windows_df.join(
                window_sizes_df.filter("window_lines >= 2"), _MODEL_KEY, "semi"
            )
            fitted_df = fit_weighted_vectors(
                training_df, _MODEL_KEY, BASIC_FEATURES, self._contamination
            )
            models_df = (
                missing_df.join(window_sizes_df, _MODEL_KEY, "left")
                .fillna(0)
                .join(fitted_df, _MODEL_KEY, "left")
            )
            self.models.append(models_df, batch_id)
        return saved_df.unionByName(self.models.read([batch_id])).join(
            model_keys_df, _MODEL_KEY, "semi"
        )
