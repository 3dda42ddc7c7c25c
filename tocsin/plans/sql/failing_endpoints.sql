-- uses: flagged_lines
SELECT host, hour_start,
       row_number() OVER (PARTITION BY host, hour_start ORDER BY count(*) DESC, min(ts_ns), endpoint)::INT AS place,
       endpoint, count(*) AS mentions
FROM (
    SELECT *, unnest(regexp_extract_all(message, '(?:\p{Nd}{1,3}\.){3}\p{Nd}{1,3}:\p{Nd}+')) AS endpoint
    FROM flagged_lines
    WHERE is_connection_fail + is_no_route + is_tcp_error > 0
)
GROUP BY host, hour_start, endpoint
QUALIFY place <= 10
