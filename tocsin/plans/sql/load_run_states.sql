WITH documents AS (SELECT host, if(json_valid(body), body, NULL)::JSON AS body FROM run_states),
templates AS (
    SELECT host, unnest(map_entries((body -> 'known_templates')::MAP(VARCHAR, JSON)), recursive := true) FROM documents
), alerted AS (
    SELECT host, unnest(map_entries((body -> 'alerted_templates')::MAP(VARCHAR, DOUBLE)), recursive := true)
    FROM documents
), containers AS (
    SELECT DISTINCT host, unnest((body -> 'known_containers')::VARCHAR[]) AS name FROM documents
)
SELECT host, 'template' AS entry_kind, key AS entry_name, value ->> 'template' AS template,
       (value ->> 'avg_count')::DOUBLE AS avg_count, NULL::TIMESTAMP AS last_alert
FROM templates
WHERE avg_count IS NOT NULL
UNION ALL
SELECT host, 'alerted', key, NULL, NULL, epoch_ms(round(value * 1000)::BIGINT) FROM alerted WHERE value IS NOT NULL
UNION ALL
SELECT host, 'container', name, NULL, NULL, NULL FROM containers WHERE name IS NOT NULL
