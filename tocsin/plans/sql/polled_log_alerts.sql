-- uses: archive_as_export as log_lines, no_run_states as run_states, log_alert_job
WITH fetched AS (
    SELECT host, epoch_us(fetched_at) - lookback_s * 1000000::BIGINT AS start, epoch_us(fetched_at) AS stop
    FROM log_responses
    WHERE (if(json_valid(body), body, NULL) ->> 'status') = 'success'
), cuts AS (
    SELECT host, unnest([start, stop]) AS cut FROM fetched
    UNION
    SELECT host, unnest([epoch_us(run_end) - 300000000, epoch_us(run_end)]) FROM log_alert_job
), stretches AS (
    SELECT host, cut, lead(cut) OVER (PARTITION BY host ORDER BY cut) - cut AS width FROM cuts
), covered AS (
    SELECT * FROM stretches s
    WHERE EXISTS (FROM fetched f WHERE f.host = s.host AND f.start <= s.cut AND s.cut < f.stop)
), shares AS (
    SELECT a.*, (SELECT coalesce(sum(width), 0) / 300000000 FROM covered c
                 WHERE c.host = a.host AND epoch_us(a.run_end) - c.cut BETWEEN 1 AND 300000000) AS fetched_share
    FROM log_alert_job a
)
SELECT *, if(alert_type = 'silent_container', if(fetched_share = 1, 'silent', 'fetch_gap'), NULL) AS cause FROM shares
