WITH assessed AS (
    SELECT reply_id, regexp_extract(reply_text, '(?s)\{.*\}') AS stretch,
           CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'call_failed'
                WHEN coalesce(stretch, '') = '' THEN 'no_json'
                WHEN NOT json_valid(stretch) THEN 'bad_json'
                ELSE 'ok' END AS outcome,
           if(outcome = 'ok', stretch, NULL)::JSON AS answer
    FROM model_replies
)
SELECT reply_id, outcome,
       answer ->> 'root_cause' AS root_cause,
       answer ->> 'affected_component' AS affected_component,
       answer ->> 'layer' AS layer,
       answer ->> 'blast_radius' AS blast_radius,
       answer ->> 'confidence' AS confidence,
       answer ->> 'why_now' AS why_now,
       if(json_type(answer, 'remediation') = 'ARRAY', answer ->> '$.remediation[*]', NULL) AS remediation,
       answer ->> 'prevention' AS prevention,
       answer ->> 'estimated_fix_time' AS estimated_fix_time,
       answer ->> 'related_metrics' AS related_metrics,
       answer ->> 'runbook_hint' AS runbook_hint
FROM assessed
