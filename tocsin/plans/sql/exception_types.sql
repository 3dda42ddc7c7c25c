-- uses: flagged_lines
SELECT host, hour_start, exception_type, count(*) AS mentions
FROM (
    SELECT *, unnest(regexp_extract_all(message, '[A-Z][a-zA-Z]+Error|[A-Z][a-zA-Z]+Exception')) AS exception_type
    FROM flagged_lines
    WHERE is_exception = 1
)
GROUP BY ALL
