-- uses: container_presence as presence
SELECT host, run_end, container,
       NOT EXISTS (FROM presence WHERE presence.host = expected.host AND presence.run_end = expected.run_end)
           AS host_empty,
       last_ts_ns
FROM (SELECT * REPLACE (run_end + INTERVAL 5 MINUTE AS run_end) FROM presence) AS expected
ANTI JOIN presence USING (host, run_end, container)
WHERE run_end <= (SELECT max(run_end) FROM presence)
