-- uses: clean_log_lines
SELECT host,
       row_number() OVER (PARTITION BY host ORDER BY ts_ns DESC, container, message, source)::INT AS place,
       container, source, ts_ns, message,
       count(*) OVER (PARTITION BY host) AS lines_in_range
FROM clean_log_lines
WHERE ts >= (SELECT date_trunc('minute', max(ts)) - INTERVAL 59 MINUTE FROM clean_log_lines)
QUALIFY place <= 1000
