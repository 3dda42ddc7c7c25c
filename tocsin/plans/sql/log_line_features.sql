-- uses: timed_lines
SELECT host, hour_start, container, ts_ns, message, message_length, time_bucket,
       count(*) OVER (PARTITION BY host, container, time_bucket) AS burst_count,
       count(*) OVER (PARTITION BY host, hour_start, container, message) AS msg_repeat_count
FROM timed_lines
