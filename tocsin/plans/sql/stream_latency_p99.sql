-- uses: http_latency_p99
SELECT * FROM http_latency_p99
