-- uses: imported_baselines as saved_baselines, presence_with_saved as presence, template_alerts, silent_containers
SELECT host, run_end, alert_type, template_id AS subject, severity, containers, template, line_count, avg_count,
       sample_line, message
FROM template_alerts
UNION ALL
SELECT host, run_end, 'silent_container', container, severity, container, NULL, NULL, NULL, NULL, message
FROM silent_containers
