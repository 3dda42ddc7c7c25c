-- uses: load_run_states
SELECT host, entry_name AS pattern, max(template) AS template, max(avg_count) AS avg_count,
       max(last_alert) AS last_alert
FROM load_run_states
WHERE entry_kind <> 'container'
GROUP BY ALL
