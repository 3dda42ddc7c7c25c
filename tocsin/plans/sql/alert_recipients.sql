-- uses: ingest_alert_webhooks
WITH listed AS (
    SELECT delivery_id, alert_index, service,
           unnest(coalesce(owners, (SELECT owners FROM service_owners WHERE service = 'default'), [])
                  || ['oncall@ops.example, duty@ops.example']) AS addresses
    FROM ingest_alert_webhooks LEFT JOIN service_owners USING (service)
)
SELECT DISTINCT delivery_id, alert_index,
       regexp_replace(piece, '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS recipient, service
FROM (SELECT *, unnest(string_split(addresses, ',')) AS piece FROM listed)
WHERE recipient <> ''
