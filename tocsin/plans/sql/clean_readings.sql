SELECT site, metric_id, make_timestamp(epoch_us(ts)) AS ts, max(value) AS value
FROM check_readings
WHERE isfinite(value)
GROUP BY ALL
