-- uses: log_alert_job
SELECT host, run_end, count(container) AS line_count, count(DISTINCT container) AS containers,
       count(*) FILTER (alert_type = 'silent_container') AS silent_alerts,
       count(*) FILTER (alert_type = 'new_template') AS new_template_alerts,
       count(*) FILTER (alert_type = 'spike') AS spike_alerts,
       count(alert_type) AS total_alerts
FROM (
    SELECT host, run_end, container FROM timed_lines
    UNION ALL BY NAME
    SELECT host, run_end, alert_type FROM log_alert_job
)
GROUP BY ALL
