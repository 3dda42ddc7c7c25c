-- uses: metric_results
WITH items AS (
    SELECT * EXCLUDE (result), unnest(result) AS item, generate_subscripts(result, 1) - 1 AS series_index
    FROM metric_results
    WHERE kind = 'range'
), points AS (
    SELECT * EXCLUDE (item, pairs), unnest(pairs) AS pair, generate_subscripts(pairs, 1) - 1 AS point_index
    FROM (
        SELECT *, item -> '$.values[*]' AS pairs,
               list_sort(map_entries((item -> 'metric')::MAP(VARCHAR, VARCHAR))) AS labels
        FROM items
    )
)
SELECT response_id, series_index::INT AS series_index, point_index::INT AS point_index, site, metric_id,
       coalesce(array_to_string([e.key || '=' || e.value FOR e IN labels IF e.value <> ''], ','), '') AS series,
       epoch_ms(round(try_cast(pair ->> 0 AS DOUBLE) * 1000)::BIGINT) AS ts,
       nullif(try_cast(pair ->> 1 AS DOUBLE), 'NaN'::DOUBLE) AS value
FROM points
