-- uses: clean_log_lines
SELECT host, container, row_number() OVER (PARTITION BY host, container ORDER BY ts_ns DESC, message)::INT AS place,
       ts_ns, message
FROM clean_log_lines
QUALIFY place <= 100
