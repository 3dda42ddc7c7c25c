-- uses: counter_increases
WITH buckets AS (
    SELECT site,
           coalesce(array_to_string([e.key || '=' || e.value FOR e IN map_entries(labels) IF e.key <> 'le'], ','), '')
               AS series,
           window_end, try_cast(labels['le'] AS DOUBLE) AS bound, sum(rate) AS rate
    FROM counter_increases
    WHERE metric = 'http_request_duration_seconds_bucket' AND (isfinite(bound) OR labels['le'] = '+Inf')
    GROUP BY 1, 2, 3, 4
), histograms AS (
    SELECT site, series, window_end, list(bound ORDER BY bound) AS bounds, list(raised ORDER BY bound) AS rates,
           max(raised) FILTER (isinf(bound)) AS total_rate
    FROM (SELECT *, max(rate) OVER (PARTITION BY site, series, window_end ORDER BY bound) AS raised FROM buckets)
    GROUP BY ALL
), located AS (
    SELECT *, len([rate FOR rate IN rates IF rate < 0.99 * total_rate - 1e-9]) + 1 AS i,
           coalesce(bounds[i - 1], 0) AS lower_bound, coalesce(rates[i - 1], 0) AS lower_rate
    FROM histograms
)
SELECT site, series, window_end, total_rate,
       CASE WHEN total_rate IS NULL OR total_rate <= 0 THEN NULL
            WHEN isinf(bounds[i]) THEN bounds[i - 1]
            ELSE lower_bound + (bounds[i] - lower_bound) * (0.99 * total_rate - lower_rate) / (rates[i] - lower_rate)
       END AS p99_seconds
FROM located
