-- uses: clean_readings
SELECT site, metric_id, ts, value, threshold, severity, service
FROM clean_readings JOIN metric_checks USING (metric_id)
WHERE value > threshold
