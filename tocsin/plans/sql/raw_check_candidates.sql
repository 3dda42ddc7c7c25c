-- uses: cpu_usage_percent, memory_disk_used_percent, http_error_rate, http_latency_p99, pod_restart_increase
-- uses: labelled_steps
WITH all_series AS (
    SELECT site, 'cpu_high' AS metric_id, window_end AS ts, cpu_percent AS value FROM cpu_usage_percent
    UNION ALL SELECT site, metric_id, ts, used_percent FROM memory_disk_used_percent
    UNION ALL SELECT site, 'http_error_rate', window_end, error_percent FROM http_error_rate
    UNION ALL SELECT site, 'http_latency_p99', window_end, p99_seconds FROM http_latency_p99
    UNION ALL SELECT site, 'pod_restarts', window_end, restarts FROM pod_restart_increase
    UNION ALL SELECT site, 'db_connections', step_ts, value FROM labelled_steps
              WHERE metric = 'pg_stat_database_numbackends'
    UNION ALL SELECT site, 'queue_backlog', step_ts, value FROM labelled_steps
              WHERE metric = 'queue_messages_ready' AND labels['queue'] = 'orders'
)
SELECT site, metric_id, ts, max(value) AS value, threshold, severity, service
FROM all_series JOIN metric_checks USING (metric_id)
GROUP BY site, metric_id, ts, threshold, severity, service
HAVING max(value) - threshold > 1e-9
