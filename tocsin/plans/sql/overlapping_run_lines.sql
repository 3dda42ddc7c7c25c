-- uses: clean_log_lines
-- Every line in each run that sees it, when runs end every ten minutes and look back fifteen.
SELECT *
FROM (SELECT *, time_bucket(INTERVAL 10 MINUTE, ts) + to_minutes(unnest([10, 20])) AS run_end FROM clean_log_lines)
WHERE ts >= run_end - INTERVAL 15 MINUTE
  AND run_end <= (SELECT time_bucket(INTERVAL 10 MINUTE, max(ts)) + INTERVAL 10 MINUTE FROM clean_log_lines)
