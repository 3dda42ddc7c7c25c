WITH documents AS (
    SELECT response_id, if(json_valid(body), body, NULL)::JSON AS body FROM log_responses
), streams AS (
    SELECT response_id, unnest(result) AS item, generate_subscripts(result, 1) - 1 AS stream_index
    FROM (SELECT response_id, body -> '$.data.result[*]' AS result FROM documents WHERE (body ->> 'status') = 'success')
), entries AS (
    SELECT * EXCLUDE (pairs), unnest(pairs) AS pair, generate_subscripts(pairs, 1) - 1 AS entry_index
    FROM (SELECT response_id, stream_index, item -> 'stream' AS labels, item -> '$.values[*]' AS pairs FROM streams)
)
SELECT response_id, stream_index::INT AS stream_index, entry_index::INT AS entry_index,
       coalesce(labels ->> 'host', 'unknown') AS host,
       coalesce(labels ->> 'container_name', 'unknown') AS container,
       coalesce(labels ->> 'source', 'unknown') AS source,
       coalesce(labels ->> 'compose_service', 'unknown') AS compose_service,
       try_cast(pair ->> 0 AS BIGINT) AS ts_ns,
       make_timestamp(ts_ns // 1000) AS ts,
       regexp_replace(pair ->> 1, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS message
FROM entries
WHERE regexp_full_match(pair ->> 0, '[0-9]+') AND ts_ns IS NOT NULL AND message IS NOT NULL
