SELECT site, coalesce(host, 'unknown') AS host, coalesce(container_name, 'unknown') AS container,
       labels['job'] AS job, ts_ns, message
FROM log_lines
WHERE source = 'stderr'
  AND coalesce(labels['env'], '') <> 'stage'
  AND regexp_full_match(labels['job'], 'containers|prod/.*')
  AND regexp_matches(message, '(?i)error|exception')
