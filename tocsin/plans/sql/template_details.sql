-- uses: log_line_templates
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY host, run_end ORDER BY ts_ns, container, message) AS place
    FROM log_line_templates
    WHERE template_id <> 'empty'
), marked AS (
    SELECT *, place = min(place) OVER (PARTITION BY host, run_end, template_id, container) AS is_first FROM placed
)
SELECT host, run_end, template_id, arg_min(template, place) AS template, count(*) AS line_count,
       list(container ORDER BY place) FILTER (is_first) AS container_list,
       array_to_string(container_list, ',') AS containers, arg_min(message, place) AS sample_line, min(place) AS place
FROM marked
GROUP BY host, run_end, template_id
