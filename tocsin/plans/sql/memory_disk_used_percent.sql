-- uses: labelled_samples
SELECT site, if(free.metric = 'node_filesystem_free_bytes', 'disk_usage', 'memory_high') AS metric_id, series, ts,
       (1 - free.value / nullif(total.value, 0)) * 100 AS used_percent
FROM labelled_samples AS free JOIN labelled_samples AS total USING (site, series, ts)
WHERE (free.metric = 'node_memory_MemAvailable_bytes' AND total.metric = 'node_memory_MemTotal_bytes')
   OR (free.metric = 'node_filesystem_free_bytes' AND total.metric = 'node_filesystem_size_bytes'
       AND free.labels['mountpoint'] = '/')
