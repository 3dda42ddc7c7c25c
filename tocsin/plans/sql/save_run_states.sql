-- uses: log_alert_job
WITH learned AS (
    SELECT host, pattern, arg_min(template, turn) FILTER (avg_after IS NOT NULL) AS template,
           arg_max(avg_after, turn) AS avg_count, arg_max(last_alert, turn) AS last_alert
    FROM baseline_walk
    GROUP BY ALL
), merged AS (
    SELECT host, pattern, if(saved.avg_count IS NULL, learned.template, saved.template) AS template,
           coalesce(learned.avg_count, saved.avg_count) AS avg_count,
           coalesce(learned.last_alert, saved.last_alert) AS last_alert
    FROM learned FULL JOIN saved_baselines AS saved USING (host, pattern)
)
SELECT host, 'template' AS entry_kind, pattern AS entry_name, template, avg_count, NULL::TIMESTAMP AS last_alert
FROM merged
WHERE avg_count IS NOT NULL
UNION ALL
SELECT host, 'alerted', pattern, NULL, NULL, last_alert FROM merged WHERE last_alert IS NOT NULL
UNION ALL
SELECT host, 'container', container, NULL, NULL, NULL FROM presence WHERE run_end = (SELECT max(run_end) FROM presence)
