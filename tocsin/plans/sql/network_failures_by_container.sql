-- uses: flagged_lines
SELECT host, hour_start, container, count(*) AS failures,
       row_number() OVER (PARTITION BY host, hour_start ORDER BY count(*) DESC, container)::INT AS place
FROM flagged_lines
WHERE is_connection_fail + is_no_route + is_tcp_error > 0
GROUP BY host, hour_start, container
