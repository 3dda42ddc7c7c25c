-- uses: on_time_lines as log_lines, log_volume_rate
SELECT * FROM log_volume_rate
