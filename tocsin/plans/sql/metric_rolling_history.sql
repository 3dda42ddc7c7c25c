-- uses: clean_readings
SELECT * EXCLUDE (raw), if(abs(raw) < 1e-9, 0, raw) AS standardized
FROM (
    SELECT site, metric_id, row_number() OVER (PARTITION BY site, metric_id ORDER BY ts)::INT AS place, ts, value,
           if(min(value) OVER kept = max(value) OVER kept, 0,
              (value - avg(value) OVER kept) / stddev_pop(value) OVER kept) AS raw
    FROM (SELECT * FROM clean_readings QUALIFY row_number() OVER (PARTITION BY site, metric_id ORDER BY ts DESC) <= 60)
    WINDOW kept AS (PARTITION BY site, metric_id)
)
