WITH leads AS (
    SELECT coalesce(host, 'unknown') AS host, ts_ns, (ts_ns - (ts_ns % 1000 + 1000) % 1000) // 1000 - micros AS lead,
           make_timestamp((micros // 300000000 + 1) * 300000000) AS window_end
    FROM (SELECT *, epoch_us(received_at) AS micros FROM log_lines)
)
SELECT host, window_end, list(lead ORDER BY lead)[(count(*) + 1) // 2] AS offset_us,
       count(*) FILTER (abs(lead) <= 600000000) AS accepted_lines, count(*) FILTER (lead < -600000000) AS late_lines,
       count(*) FILTER (lead > 600000000) AS future_lines,
       max(max(ts_ns) FILTER (abs(lead) <= 600000000)) OVER (PARTITION BY host ORDER BY window_end) AS progress_ns
FROM leads
GROUP BY host, window_end
