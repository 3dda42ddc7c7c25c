-- uses: ingest_log_responses
WITH polls AS (
    SELECT response_id, host, fetched_at, if(json_valid(body), body, NULL) ->> 'status' AS status,
           coalesce(containers, []) AS present,
           lag(containers) OVER (PARTITION BY host ORDER BY fetched_at, response_id) AS earlier
    FROM log_responses
    LEFT JOIN (SELECT response_id, list(DISTINCT container) AS containers FROM ingest_log_responses GROUP BY ALL)
        USING (response_id)
    WHERE lookback_s = 300
)
SELECT response_id, unnest([name FOR name IN earlier IF NOT list_contains(present, name)]) AS container, host,
       make_timestamp(epoch_us(fetched_at)) AS fetched_at,
       CASE WHEN status IS DISTINCT FROM 'success' THEN 'fetch_failed'
            WHEN len(present) = 0 THEN 'no_lines'
            ELSE 'silent' END AS cause
FROM polls
