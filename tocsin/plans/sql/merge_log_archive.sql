-- uses: ingest_log_responses
SELECT line.host, container, source, compose_service, ts_ns, message,
       make_timestamp(epoch_us(min(fetched_at))) AS first_fetched_at,
       make_timestamp(epoch_us(max(fetched_at))) AS last_fetched_at
FROM ingest_log_responses AS line JOIN log_responses USING (response_id)
GROUP BY ALL
