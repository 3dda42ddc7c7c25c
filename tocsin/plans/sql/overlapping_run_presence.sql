-- uses: container_presence, load_run_states
-- Ten-minute runs, squeezed to five minutes each so that the definition of silences applies to them.
WITH seen AS (
    SELECT * FROM container_presence
    UNION ALL
    SELECT host, (SELECT min(run_end) - INTERVAL 10 MINUTE FROM container_presence), entry_name, NULL
    FROM load_run_states
    WHERE entry_kind = 'container'
)
SELECT * REPLACE (make_timestamp(epoch_us(run_end) // 2) AS run_end) FROM seen
