-- uses: rated_lines
SELECT host, hour_start,
       row_number() OVER (PARTITION BY host, hour_start ORDER BY count(*) DESC, container, message)::INT AS place,
       container, left(message, 120) AS message_head, count(*) AS line_count
FROM rated_lines
WHERE severity_score >= 3
GROUP BY host, hour_start, container, message
QUALIFY place <= 10
