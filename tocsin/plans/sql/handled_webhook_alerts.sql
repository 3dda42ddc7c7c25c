-- uses: alert_relevant_logs, alert_rca_with_fallback, alert_recipients
-- All that is fixed about a handled webhook alert, its prompt and its mail.
WITH logs AS (
    SELECT delivery_id, alert_index, count(*)::INT AS kept, string_agg(message, chr(10) ORDER BY place) AS joined,
           string_agg('  > ' || message, chr(10) ORDER BY place) FILTER (in_mail) AS quoted
    FROM alert_relevant_logs
    GROUP BY ALL
), routes AS (
    SELECT delivery_id, alert_index, string_agg(recipient, ', ' ORDER BY recipient) AS recipients
    FROM alert_recipients
    GROUP BY ALL
)
SELECT delivery_id, alert_index, site, service, metric_id, severity, ts, coalesce(kept, 0) AS log_count, rca_source,
       coalesce(root_cause, '') AS root_cause, coalesce(confidence, '') AS confidence,
       coalesce(estimated_fix_time, '') AS fix_time, recipients,
       coalesce(joined, 'No logs captured.') AS log_sample,
       coalesce(quoted, '  (none)') AS log_snippet,
       format('[{}] {} Anomaly: {} — {}', upper(severity),
              CASE severity WHEN 'critical' THEN '🔴' WHEN 'warning' THEN '🟡' WHEN 'info' THEN '🔵' ELSE '⚠️' END,
              service, metric_desc) AS subject_head,
       coalesce(array_to_string(list_transform(remediation, lambda step, i: format('  {}. {}', i, step)), chr(10)), '')
           AS steps_text
FROM ingest_alert_webhooks
JOIN alert_rca_with_fallback USING (delivery_id, alert_index)
JOIN routes USING (delivery_id, alert_index)
LEFT JOIN logs USING (delivery_id, alert_index)
