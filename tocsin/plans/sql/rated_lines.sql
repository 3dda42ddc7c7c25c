-- uses: flagged_lines
SELECT *,
       CASE WHEN is_critical > 0 THEN 5
            WHEN is_exception + is_oom + is_segfault > 0 THEN 4
            WHEN is_error + is_connection_fail + is_no_route > 0 THEN 3
            WHEN is_timeout + is_http_error + is_stacktrace + is_tcp_error + is_warning > 0 THEN 2
            ELSE 1 END AS severity_score,
       ['INFO', 'WARNING', 'ERROR', 'EXCEPTION', 'CRITICAL'][severity_score] AS severity
FROM flagged_lines
