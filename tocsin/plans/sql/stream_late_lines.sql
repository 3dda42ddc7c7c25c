SELECT coalesce(host, 'unknown') AS host,
       time_bucket(INTERVAL 5 MINUTE, make_timestamp(ts_ns // 1000)) + INTERVAL 5 MINUTE AS run_end,
       count(*) FILTER (delay <= 600000000) AS on_time_lines, count(*) FILTER (delay > 600000000) AS late_lines,
       max(delay) AS max_delay_us
FROM (SELECT *, epoch_us(received_at) - ts_ns // 1000 AS delay FROM log_lines)
GROUP BY 1, 2
