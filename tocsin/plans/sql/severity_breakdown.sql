-- uses: rated_lines
SELECT host, hour_start, levels.severity, severity_score, count(ts_ns) AS line_count,
       repeat('#', least(count(ts_ns), 50)) AS bar
FROM (
    SELECT *, unnest(['INFO', 'WARNING', 'ERROR', 'EXCEPTION', 'CRITICAL']) AS severity,
           unnest([1, 2, 3, 4, 5]) AS severity_score
    FROM (SELECT DISTINCT host, hour_start FROM rated_lines)
) AS levels
LEFT JOIN rated_lines USING (host, hour_start, severity_score)
GROUP BY ALL
