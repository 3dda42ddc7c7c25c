-- uses: on_time_lines as log_lines, timed_lines
SELECT host, container, time_bucket, count(*) AS burst_count FROM timed_lines GROUP BY ALL HAVING count(*) > 50
