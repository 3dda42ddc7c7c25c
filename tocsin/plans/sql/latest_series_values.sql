-- uses: labelled_samples
SELECT site, metric, series, max(ts) AS ts, arg_max(value, ts) AS value, count(*) AS samples
FROM labelled_samples
GROUP BY ALL
