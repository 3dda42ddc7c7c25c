-- uses: container_presence, load_run_states
SELECT * FROM container_presence
UNION ALL
SELECT host, (SELECT min(run_end) - INTERVAL 5 MINUTE FROM container_presence), entry_name, NULL
FROM load_run_states
WHERE entry_kind = 'container'
