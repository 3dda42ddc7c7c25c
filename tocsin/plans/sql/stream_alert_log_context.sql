-- uses: on_time_lines as log_lines, alert_log_context
SELECT * FROM alert_log_context
