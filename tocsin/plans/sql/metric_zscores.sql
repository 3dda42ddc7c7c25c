-- uses: clean_readings
SELECT * EXCLUDE (raw), if(abs(raw) < 1e-9, 0, raw) AS z, coalesce(abs(raw) - 3 > 1e-9, false) AS is_outlier
FROM (
    SELECT *, (count(*) OVER history)::INT AS history_size,
           if(count(*) OVER history < 10 OR min(value) OVER history = max(value) OVER history, NULL,
              (value - avg(value) OVER history) / stddev_pop(value) OVER history) AS raw
    FROM clean_readings
    WINDOW history AS (PARTITION BY site, metric_id ORDER BY ts ROWS BETWEEN 59 PRECEDING AND 1 PRECEDING)
)
