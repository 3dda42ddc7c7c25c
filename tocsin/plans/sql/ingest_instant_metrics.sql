-- uses: metric_results
SELECT response_id, site, metric_id, len(result)::INT AS series_count,
       epoch_ms(round(try_cast(result[1] ->> '$.value[0]' AS DOUBLE) * 1000)::BIGINT) AS ts,
       nullif(try_cast(result[1] ->> '$.value[1]' AS DOUBLE), 'NaN'::DOUBLE) AS value,
       CASE WHEN series_count IS NULL THEN 'failed'
            WHEN series_count = 0 THEN 'empty'
            WHEN value IS NULL THEN 'no_value'
            ELSE 'ok' END AS outcome
FROM metric_results
WHERE kind = 'instant'
