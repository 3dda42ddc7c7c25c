-- uses: ingest_alert_webhooks
SELECT delivery_id, alert_index,
       coalesce(root_cause, metric_id || ' exceeded threshold of 0.0') AS root_cause,
       service AS affected_component,
       'unknown' AS layer,
       service || ' service degraded' AS blast_radius,
       'low' AS confidence,
       'Unknown — check recent deployments or traffic patterns' AS why_now,
       [coalesce(fix, 'Investigate service logs and recent changes'), 'Check recent deployments', 'Review service logs',
        'Escalate if not resolved in 15min'] AS remediation,
       'Set up auto-scaling and resource limits' AS prevention,
       'unknown' AS estimated_fix_time,
       'Check related services for cascading issues' AS related_metrics,
       'Check ' || service || ' runbook in your wiki' AS runbook_hint
FROM ingest_alert_webhooks LEFT JOIN rca_rules USING (metric_id)
