-- uses: rated_lines
SELECT host, container, ts_ns, message, severity, severity_score FROM rated_lines
