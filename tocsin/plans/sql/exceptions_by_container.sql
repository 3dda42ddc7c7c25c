-- uses: flagged_lines
SELECT host, hour_start, container, count(*) AS exceptions,
       row_number() OVER (PARTITION BY host, hour_start ORDER BY count(*) DESC, container)::INT AS place
FROM flagged_lines
WHERE is_exception = 1
GROUP BY host, hour_start, container
