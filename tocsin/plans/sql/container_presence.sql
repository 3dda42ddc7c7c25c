-- uses: timed_lines
SELECT host, run_end, container, max(ts_ns) AS last_ts_ns FROM timed_lines GROUP BY ALL
