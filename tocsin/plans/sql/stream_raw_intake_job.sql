-- uses: metric_results, ingest_log_responses, ingest_instant_metrics, ingest_range_metrics, ingest_alert_webhooks
WITH arrivals AS (
    SELECT 'logs' AS feed, response_id AS body_id,
           (if(json_valid(body), body, NULL) ->> 'status') IS DISTINCT FROM 'success' AS failed
    FROM log_responses
    UNION ALL SELECT 'metrics', response_id, result IS NULL FROM metric_results
    UNION ALL
    SELECT 'webhooks', delivery_id,
           json_type(document) IS DISTINCT FROM 'OBJECT' OR json_type(document, '$.alerts') NOT IN ('ARRAY', 'NULL')
    FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document FROM alert_webhooks)
), bodies AS (
    SELECT feed, body_id, count(*) AS copies, bool_or(failed) AS failed FROM arrivals GROUP BY ALL
), found AS (
    SELECT 'logs' AS feed, response_id AS body_id, ts FROM ingest_log_responses
    UNION ALL SELECT 'metrics', response_id, ts FROM ingest_instant_metrics WHERE outcome = 'ok'
    UNION ALL SELECT 'metrics', response_id, ts FROM ingest_range_metrics
    UNION ALL SELECT 'webhooks', delivery_id, ts FROM ingest_alert_webhooks
)
SELECT feed, body_id, copies,
       CASE WHEN failed THEN 'failed' WHEN count(found.feed) = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       count(found.feed) AS records, min(ts) AS first_ts, max(ts) AS last_ts
FROM bodies LEFT JOIN found USING (feed, body_id)
GROUP BY feed, body_id, copies, failed
