-- uses: alert_rule_rca, parse_rca_replies
WITH replies AS (
    SELECT *
    FROM (SELECT delivery_id, alert_index, max(reply_id) AS reply_id FROM model_replies GROUP BY ALL)
    JOIN parse_rca_replies USING (reply_id)
)
SELECT delivery_id, alert_index, 'model' AS rca_source, outcome AS reply_outcome,
       * EXCLUDE (delivery_id, alert_index, reply_id, outcome)
FROM replies SEMI JOIN alert_rule_rca USING (delivery_id, alert_index)
WHERE outcome = 'ok'
UNION ALL BY NAME
SELECT alert_rule_rca.*, 'rules' AS rca_source, coalesce(outcome, 'no_reply') AS reply_outcome
FROM alert_rule_rca LEFT JOIN replies USING (delivery_id, alert_index)
WHERE outcome IS DISTINCT FROM 'ok'
