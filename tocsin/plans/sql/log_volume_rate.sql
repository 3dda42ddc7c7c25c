-- uses: clean_log_lines
SELECT host, container, window_end, count(*) AS line_count, count(*) / 300 AS lines_per_second
FROM (SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(1, 6))) AS window_end FROM clean_log_lines)
GROUP BY ALL
