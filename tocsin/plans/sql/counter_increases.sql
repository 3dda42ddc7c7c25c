-- uses: labelled_samples
-- Every counter over windows of five minutes, and the restart counter also over windows of an hour.
WITH spans AS (
    SELECT *, unnest(if(metric = 'kube_pod_container_status_restarts_total', [5, 60], [5])) AS minutes
    FROM labelled_samples
    WHERE ends_with(metric, '_total') OR ends_with(metric, '_bucket')
), members AS (
    SELECT *, lag(value) OVER (PARTITION BY site, metric, series, minutes, window_end ORDER BY ts) AS earlier
    FROM (SELECT *, date_trunc('minute', ts) + to_minutes(unnest(range(minutes + 1))) AS window_end FROM spans)
    WHERE ts <= window_end AND ts > window_end - to_minutes(minutes)
)
SELECT site, metric, series, window_end, count(*)::INT AS samples,
       sum(if(value < earlier, value, value - earlier)) AS increase,
       increase / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) AS rate, minutes, any_value(labels) AS labels
FROM members
GROUP BY site, metric, series, minutes, window_end
HAVING count(*) >= 2
