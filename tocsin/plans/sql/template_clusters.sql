-- uses: template_walk
WITH clusters AS (
    SELECT host, run_end, arg_max(template, turn) AS template, count(*) AS line_count,
           min({'ts_ns': ts_ns, 'container': container, 'message': message}) AS founder
    FROM template_walk
    WHERE slot IS NOT NULL
    GROUP BY host, run_end, bucket, slot
)
SELECT host, run_end, row_number() OVER (PARTITION BY host, run_end ORDER BY founder)::INT AS cluster_no,
       left(md5(template), 8) AS template_id, template, line_count
FROM clusters
UNION ALL
SELECT host, run_end, 0, NULL, NULL, count(*) FROM template_walk WHERE slot IS NULL GROUP BY host, run_end
