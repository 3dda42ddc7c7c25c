-- uses: flagged_lines
SELECT host, container, ts_ns, message, COLUMNS('^is_') FROM flagged_lines
