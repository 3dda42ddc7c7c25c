-- uses: on_time_lines as log_lines, signature_baselines
SELECT host, run_end, signature, outcome AS alert_type, if(outcome = 'spike', 'ERROR', 'WARNING') AS severity,
       line_count, avg_before
FROM signature_baselines
WHERE outcome IN ('new_template', 'spike')
