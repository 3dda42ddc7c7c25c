-- uses: ingest_range_metrics
SELECT site, metric_id, series, ts, value, response_id, make_timestamp(epoch_us(fetched_at)) AS fetched_at
FROM ingest_range_metrics JOIN metric_responses USING (response_id, site, metric_id)
WHERE ts IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site, metric_id, series, ts
    ORDER BY fetched_at DESC, response_id DESC, series_index DESC, point_index DESC
) = 1
