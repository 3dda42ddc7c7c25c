"""Log alerting on persistent templates. Each invocation incrementally updates the stored dictionaries with new runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tocsin.functions.clock import RUN_INTERVAL_SECONDS
from tocsin.functions.signatures import get_shape_columns
from tocsin.jobs.horizon import Horizon
from tocsin.operators.baselines import select_baseline_alerts
from tocsin.operators.lasting_templates import (
    BUCKET_KEYS,
    count_run_signatures,
    trace_template_groups,
)
from tocsin.operators.log_lines import RUN_KEYS, RunSchedule, clean_lines, with_run_end
from tocsin.operators.templates import LINE_ORDER
from tocsin.scratch import materialize, scratch_scope
from tocsin.sinks.tables import AppendTable, KeyedTable, write_in_parallel
from tocsin.sources.growing_log import GrowingLog
from tocsin.sources.tables import repartition_small_scan

GROUP_KEY = ["host", "founder"]

_TRACE_SCHEMA = (
    "host string, run_end timestamp, founder string, template string, parents int, line_count bigint, "
    "avg_before double, avg_after double, outcome string"
)

# One row per ``founder`` (a group's first signature): group state while it equals ``current``, an alias once merged.
# The row with an empty founder holds the host's watermarks: its last run end and latest ``received_at``.
_STATE_SCHEMA = (
    "host string, founder string, token_count int, first_token string, current string, first_ns bigint, "
    "template string, avg_count double, alerted bigint, read_until timestamp, received_until timestamp"
)


class PersistentTemplates:
    """Maintains per-host dictionaries in ``state_dir`` and the ``template_trace`` and ``template_alerts`` tables."""

    def __init__(self, spark: SparkSession, output: str, state_dir: str):
        self._spark = spark
        self._output = output
        self._state = KeyedTable(spark, state_dir, _STATE_SCHEMA, GROUP_KEY)
        self.trace = AppendTable(spark, f"{output}/template_trace", _TRACE_SCHEMA)
        self.alerts = AppendTable(spark, f"{output}/template_alerts")
        self.missed_lines = AppendTable(spark, f"{output}/missed_lines")

    def aliases(self) -> DataFrame:
        """Map every ``founder`` seen so far to its group's ``current`` founder and template."""
        founders = self._state.read().filter("founder <> ''")
        groups = founders.filter("founder = current").select(
            "host", "current", "template"
        )
        return founders.select(*GROUP_KEY, "current").join(groups, ["host", "current"])

    @scratch_scope()
    def advance(self, log: GrowingLog, horizon: Horizon = Horizon()) -> None:
        """Process each host's new runs within the horizon, writing only the groups that change.

        Each run is processed once; late-arriving lines are stored in ``missed_lines``. State is committed last,
        so an interrupted job replays the same runs without writing duplicates.
        """
        host_watermarks = (
            self._state.read()
            .filter("founder = ''")
            .select("host", "read_until", "received_until")
        )
        raw_lines = log.exported
        max_watermark = None
        is_new = F.expr("nvl(run_end > read_until, true)")
        if next_version := self._state.next_number():
            host_watermarks = materialize(host_watermarks)
            max_watermark = host_watermarks.agg(
                F.unix_seconds(F.max("read_until"))
            ).first()[0]
        filter_to_horizon = horizon.selection(
            log.pending(max_watermark), max_watermark, RunSchedule(), self._output
        )

        def assign_runs(lines: DataFrame) -> DataFrame:
            return with_run_end(
                clean_lines(filter_to_horizon(lines), "received_at")
            ).join(host_watermarks, "host", "left")

        if max_watermark is not None:
            incoming = assign_runs(log.arrivals)
            line_key = [*RUN_KEYS, *LINE_ORDER, "received_at"]
            self.missed_lines.append_once(
                incoming.filter(~is_new).filter("received_at > received_until")[
                    line_key
                ],
                line_key,
            )
            start = (F.unix_seconds(F.min("run_end")) - RUN_INTERVAL_SECONDS).alias(
                "start"
            )
            raw_lines = log.since(
                max_watermark,
                incoming.filter(is_new)
                .groupBy("host")
                .agg(start)
                .filter(f"start < {max_watermark}"),
            )

        counts = materialize(
            count_run_signatures(
                assign_runs(repartition_small_scan(raw_lines, "ts_ns")).filter(is_new)
            )
        )
        prev_state = materialize(self._state.read(only=counts.select(BUCKET_KEYS)))
        trace = materialize(
            trace_template_groups(counts, prev_state.filter("founder = current"))
        )
        trace_rows = trace.to(StructType.fromDDL(_TRACE_SCHEMA))
        trace_key = [*RUN_KEYS, "founder"]
        write_in_parallel(
            self._spark,
            lambda: self.trace.append_attempt(trace_rows, trace_key, next_version),
            lambda: self.alerts.append_attempt(
                select_baseline_alerts(trace_rows), trace_key, next_version
            ),
        )
        watermark_exprs = (
            "max(run_end) as read_until",
            "max(greatest(received_at, received_until)) as received_until",
        )
        new_watermarks = (
            assign_runs(raw_lines)
            .filter(is_new)
            .groupBy("host", F.lit("").alias("founder"))
            .agg(*map(F.expr, watermark_exprs))
        )
        self._state.put(
            _compute_group_updates(trace, prev_state).unionByName(
                new_watermarks, allowMissingColumns=True
            )
        )
        log.mark_seen()


def _compute_group_updates(trace: DataFrame, prev_state: DataFrame) -> DataFrame:
    """Return the latest state of each group in ``trace``, plus aliases that are new or whose group was merged."""
    merges = trace.selectExpr(
        "host", "explode(absorbed) as founder", "founder as current"
    )
    stale_aliases = prev_state.filter("founder <> current").join(
        merges.toDF("host", "current", "_"), ["host", "current"], "semi"
    )
    aliases = materialize(merges.union(stale_aliases.select(merges.columns)))
    # Pointer jumping: each iteration doubles the hops resolved, until every alias points to a current founder.
    while True:
        next_hops = aliases.join(
            aliases.toDF("host", "current", "next"), ["host", "current"], "left"
        )
        if next_hops.filter("next is not null").isEmpty():
            break
        aliases = materialize(
            next_hops.selectExpr(*GROUP_KEY, "nvl(next, current) as current")
        )
    latest_state = F.expr(
        "max_by(struct(first_ns, template, avg_after as avg_count, alerted), run_end) as last"
    )
    groups = (
        trace.groupBy(*GROUP_KEY).agg(latest_state).join(aliases, GROUP_KEY, "anti")
    )
    updates = groups.selectExpr(*GROUP_KEY, "founder as current", "last.*").unionByName(
        aliases, allowMissingColumns=True
    )
    return updates.withColumns(get_shape_columns("founder"))
