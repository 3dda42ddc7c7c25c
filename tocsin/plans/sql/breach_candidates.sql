-- uses: metric_zscores
SELECT site, metric_id, ts, value, service, threshold, severity,
       concat_ws('+', if(value > threshold, 'static', NULL), if(is_outlier, 'zscore', NULL)) AS detected_by
FROM metric_zscores JOIN metric_checks USING (metric_id)
WHERE value > threshold OR is_outlier
