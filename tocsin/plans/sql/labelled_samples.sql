SELECT site, metric, coalesce(array_to_string([e.key || '=' || e.value FOR e IN entries], ','), '') AS series,
       make_timestamp(epoch_us(ts)) AS ts, max(value) AS value, count(*) AS copies,
       any_value(map_from_entries(entries)) AS labels
FROM (SELECT *, [e FOR e IN list_sort(map_entries(labels)) IF e.value <> ''] AS entries FROM metric_samples)
WHERE isfinite(value)
GROUP BY 1, 2, 3, 4
