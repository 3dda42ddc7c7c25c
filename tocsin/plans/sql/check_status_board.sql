WITH newest AS (
    SELECT * FROM check_readings QUALIFY ts = max(ts) OVER (PARTITION BY site, metric_id)
), latest AS (
    SELECT site, metric_id, make_timestamp(epoch_us(ts)) AS ts, max(value) FILTER (NOT isnan(value)) AS reading
    FROM newest
    GROUP BY ALL
), expected AS (
    SELECT site, unnest((SELECT list(metric_id) FROM metric_checks)) AS metric_id
    FROM (SELECT DISTINCT site FROM check_readings)
)
SELECT site, metric_id, description, service, threshold, severity, ts, round(reading, 4) AS value,
       CASE WHEN reading IS NULL THEN 'NO DATA'
            WHEN reading <> 0 AND reading > threshold THEN 'ANOMALY'
            ELSE 'OK' END AS status
FROM expected JOIN metric_checks USING (metric_id) LEFT JOIN latest USING (site, metric_id)
