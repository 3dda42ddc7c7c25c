-- uses: on_time_lines as log_lines, silences
SELECT * FROM silences
