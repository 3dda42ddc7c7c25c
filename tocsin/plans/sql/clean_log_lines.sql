SELECT *, length(message)::INT AS message_length
FROM (
    SELECT site,
           coalesce(host, 'unknown') AS host,
           coalesce(container_name, 'unknown') AS container,
           coalesce(source, 'unknown') AS source,
           coalesce(compose_service, 'unknown') AS compose_service,
           ts_ns,
           make_timestamp(ts_ns // 1000) AS ts,
           regexp_replace(message, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS message
    FROM log_lines
)
