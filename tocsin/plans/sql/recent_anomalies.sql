-- uses: metric_alert_cooldown, ingest_alert_webhooks
SELECT *, place <= 10 AS on_dashboard
FROM (
    SELECT site,
           row_number() OVER (PARTITION BY site ORDER BY ts DESC, metric_id, service, severity, detected_by)::INT
               AS place,
           ts, service, metric_id, value, severity, detected_by,
           coalesce(root_cause, printf('%s exceeded threshold of %.1f', metric_id, threshold)) AS root_cause,
           'low' AS confidence, 'unknown' AS fix_time
    FROM (SELECT * FROM metric_alert_cooldown UNION ALL BY NAME SELECT * FROM ingest_alert_webhooks)
    LEFT JOIN rca_rules USING (metric_id)
)
WHERE place <= 50
