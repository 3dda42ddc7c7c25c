SELECT * EXCLUDE (body),
       if(json_type(body, '$.data.result') = 'ARRAY', body -> '$.data.result[*]', NULL) AS result
FROM (SELECT * REPLACE (if(json_valid(body), body, NULL)::JSON AS body) FROM metric_responses)
