-- uses: container_presence
WITH seen AS (
    SELECT host, run_end, container, max(last_ts_ns) AS last_ts_ns
    FROM (SELECT * REPLACE (run_end + to_minutes(unnest([0, 5, 10])) AS run_end) FROM container_presence)
    GROUP BY ALL
)
SELECT *
FROM (SELECT * REPLACE (run_end + INTERVAL 5 MINUTE AS run_end) FROM seen)
ANTI JOIN seen USING (host, run_end, container)
WHERE run_end <= (SELECT max(run_end) FROM container_presence)
