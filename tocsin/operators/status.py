"""Status page views: current check status, recent anomalies and store health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators.detectors import CHECK_KEYS
from tocsin.operators.ordering import top_n_per_group

# Number of anomalies per site in the history view and on the dashboard.
HISTORY_LENGTH = 50
DASHBOARD_LENGTH = 10


def build_status_board(polls: DataFrame, checks: DataFrame) -> DataFrame:
    """Return the latest poll and ``status`` of every catalogued check at every reporting site.

    If the latest poll has no numeric value, the status is 'NO DATA'; a stale value could be mistaken for a current one.
    """
    latest_polls = polls.groupBy(*CHECK_KEYS).agg(
        F.expr("max(struct(ts, nanvl(value, null) as value)) as poll")
    )
    metric_ids = checks.agg(F.collect_list("metric_id")).scalar()
    expected_checks = (
        polls.select("site")
        .distinct()
        .withColumn("ids", metric_ids)
        .selectExpr("site", "explode(ids) as metric_id")
    )
    board = expected_checks.join(checks, "metric_id").join(
        latest_polls, CHECK_KEYS, "left"
    )
    return board.selectExpr(
        *CHECK_KEYS,
        "description",
        "service",
        "threshold",
        "severity",
        "poll.ts",
        "round(poll.value, 4) as value",
        """case when poll.value is null then 'NO DATA'
                when poll.value <> 0 and poll.value > threshold then 'ANOMALY'
                else 'OK' end as status""",
    )


def get_latest_anomalies(history: DataFrame, limit: int = HISTORY_LENGTH) -> DataFrame:
    """Return each site's latest anomalies, ranked by ``place`` (1 is newest); ``on_dashboard`` flags the top ten."""
    latest = top_n_per_group(
        history,
        ["site"],
        [F.desc("ts"), "metric_id", "service", "severity", "detected_by"],
        limit,
    )
    return latest.withColumn("on_dashboard", F.col("place") <= DASHBOARD_LENGTH)


def summarize_fetch_health(fetches: DataFrame) -> DataFrame:
    """Summarize fetches per ``store`` and ``target``: latest status, counts, and last fetch and success times."""
    return fetches.groupBy("store", "target").agg(
        F.expr(
            "if(max((fetched_at, response_id, failed)).failed, 'down', 'up') as status"
        ),
        F.count("*").alias("fetches"),
        F.count_if("failed").alias("failures"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.expr("max(fetched_at) filter (where not failed) as last_success_at"),
    )
