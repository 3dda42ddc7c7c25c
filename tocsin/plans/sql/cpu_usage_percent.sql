-- uses: counter_increases
SELECT site, window_end, count(*) AS series_count, 100 * avg(rate) AS cpu_percent
FROM counter_increases
WHERE metric = 'node_cpu_seconds_total' AND labels['mode'] IS DISTINCT FROM 'idle'
GROUP BY ALL
