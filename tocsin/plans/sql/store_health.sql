-- uses: metric_results
WITH fetches AS (
    SELECT 'logs' AS store, host AS target, fetched_at, response_id,
           (if(json_valid(body), body, NULL) ->> 'status') IS DISTINCT FROM 'success' AS failed
    FROM log_responses
    UNION ALL
    SELECT 'metrics', site, fetched_at, response_id, result IS NULL FROM metric_results
)
SELECT store, target, if(last(failed ORDER BY fetched_at, response_id), 'down', 'up') AS status, count(*) AS fetches,
       count(*) FILTER (failed) AS failures, make_timestamp(epoch_us(max(fetched_at))) AS last_fetched_at,
       make_timestamp(epoch_us(max(fetched_at) FILTER (NOT failed))) AS last_success_at
FROM fetches
GROUP BY store, target
