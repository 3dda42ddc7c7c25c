-- The rows of candidates that become alerts.
WITH RECURSIVE chain AS (
    SELECT site, metric_id, min(ts) AS ts FROM candidates GROUP BY ALL
    UNION ALL
    SELECT site, metric_id, min(candidates.ts)
    FROM chain JOIN candidates USING (site, metric_id)
    WHERE candidates.ts >= chain.ts + INTERVAL 900 SECOND
    GROUP BY ALL
)
SELECT * FROM candidates SEMI JOIN chain USING (site, metric_id, ts)
