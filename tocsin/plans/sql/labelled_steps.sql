-- uses: labelled_samples
SELECT site, metric, series, step_ts, max(ts) AS sample_ts, arg_max(value, ts) AS value, any_value(labels) AS labels
FROM (SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(6))) AS step_ts FROM labelled_samples)
WHERE ts <= step_ts AND ts > step_ts - INTERVAL 5 MINUTE
GROUP BY ALL
