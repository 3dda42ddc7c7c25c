-- uses: alert_log_context
WITH marked AS (
    SELECT *, regexp_matches(lower(message), 'error|fatal|panic|exception|oomkilled|timeout|deadlock|connection refused'
                             || '|out of memory|segfault|kill|failed|critical') AS is_relevant
    FROM alert_log_context
), kept AS (
    SELECT *, row_number() OVER (PARTITION BY delivery_id, alert_index, is_relevant ORDER BY place)::INT AS rank
    FROM marked
    QUALIFY is_relevant = max(is_relevant) OVER (PARTITION BY delivery_id, alert_index)
        AND rank <= if(is_relevant, 30, 10)
)
SELECT delivery_id, alert_index, rank AS place, ts_ns, message, is_relevant,
       rank > max(rank) OVER (PARTITION BY delivery_id, alert_index) - 10 AS in_mail
FROM kept
