-- uses: ingest_alert_webhooks
WITH pairs AS (
    SELECT delivery_id, alert_index, ts_ns, message,
           CASE WHEN labels['service'] = service THEN 1
                WHEN labels['job'] = service THEN 2
                WHEN contains(labels['job'], service) THEN 3
                WHEN contains(labels['container'], service) THEN 4
                WHEN labels['app'] = service THEN 5
                WHEN labels['job'] <> '' THEN 6 END AS selector
    FROM ingest_alert_webhooks JOIN log_lines USING (site)
    WHERE ts_ns BETWEEN epoch_ns(ts - INTERVAL 15 MINUTE) AND epoch_ns(ts)
), chosen AS (
    SELECT * FROM pairs QUALIFY selector = min(selector) OVER (PARTITION BY delivery_id, alert_index)
)
SELECT delivery_id, alert_index,
       row_number() OVER (PARTITION BY delivery_id, alert_index ORDER BY ts_ns DESC, message)::INT AS place,
       selector, ts_ns, message
FROM chosen
QUALIFY place <= if(selector = 6, 30, 60)
