-- uses: log_alert_job
-- The parts of a run's digest and prompt whose wording is fixed.
WITH placed AS (
    SELECT alert.*, coalesce(place, 0) AS place, coalesce(container_list, [subject]) AS container_list
    FROM log_alert_job AS alert
    LEFT JOIN template_details AS detail
        ON (detail.host, detail.run_end, template_id) = (alert.host, alert.run_end, subject)
        AND alert_type <> 'silent_container'
)
SELECT host, run_end, count(*) AS alert_count, string_agg(subject, ',' ORDER BY place, subject) AS subjects,
       string_agg(CASE alert_type WHEN 'silent_container' THEN '🔴 <b>CRITICAL — Silent Container</b>'
                                  WHEN 'new_template' THEN '🟡 <b>WARNING — New Template</b>'
                                  ELSE '🟠 <b>ERROR — Spike</b>' END, chr(10) ORDER BY place, subject) AS headings,
       string_agg(format(E'\n- Type: {}\n  Containers: {}\n  Severity: {}\n  Message: {}\n  Sample log: {}\n',
                         alert_type, array_to_string(container_list, ', '), severity, message,
                         left(coalesce(sample_line, message), 200)), '' ORDER BY place, subject) AS alert_text
FROM placed
GROUP BY ALL
