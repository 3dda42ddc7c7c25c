-- uses: timed_lines
SELECT host, hour_start,
       row_number() OVER (PARTITION BY host, hour_start ORDER BY count(*) DESC, time_bucket, container)::INT AS place,
       container, time_bucket, count(*) AS burst_count
FROM timed_lines
GROUP BY host, hour_start, container, time_bucket
HAVING count(*) > 50
QUALIFY place <= 10
