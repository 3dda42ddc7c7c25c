-- uses: overlapping_run_lines as timed_lines, overlapping_run_presence as presence, log_alert_job
SELECT * REPLACE (if(alert_type = 'silent_container', make_timestamp(epoch_us(run_end) * 2), run_end) AS run_end,
                  replace(message, 'last 5 minutes', 'last 15 minutes') AS message)
FROM log_alert_job
