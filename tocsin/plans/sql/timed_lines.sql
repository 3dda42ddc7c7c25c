-- uses: clean_log_lines
SELECT *,
       date_trunc('hour', ts) AS hour_start,
       time_bucket(INTERVAL 5 MINUTE, ts) + INTERVAL 5 MINUTE AS run_end,
       time_bucket(INTERVAL 10 SECOND, ts) AS time_bucket
FROM clean_log_lines
