-- uses: counter_increases
SELECT site, window_end, sum(if(labels['status'] LIKE '5__', rate, 0)) AS error_rate, sum(rate) AS total_rate,
       100 * error_rate / nullif(total_rate, 0) AS error_percent
FROM counter_increases
WHERE metric = 'http_requests_total'
GROUP BY site, window_end
