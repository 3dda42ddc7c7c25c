WITH deliveries AS (
    SELECT DISTINCT * REPLACE (if(json_valid(body), body, NULL)::JSON AS body)
    FROM alert_webhooks
    WHERE endpoint IN ('grafana', 'alertmanager')
), alerts AS (
    SELECT * EXCLUDE (body, listed), unnest(listed) AS alert, generate_subscripts(listed, 1) - 1 AS alert_index
    FROM (
        SELECT *, if((body ->> 'alerts') IS NULL AND endpoint = 'grafana', [body], body -> '$.alerts[*]') AS listed
        FROM deliveries
    )
)
SELECT delivery_id, alert_index::INT AS alert_index, site,
       coalesce(alert ->> '$.labels.service', alert ->> '$.labels.job', 'unknown') AS service,
       coalesce(alert ->> '$.labels.alertname', if(endpoint = 'grafana', 'grafana_alert', 'alert')) AS metric_id,
       coalesce(alert ->> '$.annotations.summary', if(endpoint = 'grafana', 'Grafana Alert', 'Alert')) AS metric_desc,
       coalesce(alert ->> '$.labels.severity', 'warning') AS severity,
       0::DOUBLE AS value, 0::DOUBLE AS threshold, endpoint AS detected_by, make_timestamp(epoch_us(received_at)) AS ts
FROM alerts
WHERE (alert ->> 'status') = 'firing'
