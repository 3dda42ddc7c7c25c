-- uses: template_walk
SELECT host, run_end, container, ts_ns, message, left(md5(template), 8) AS template_id, template FROM template_walk
UNION ALL
SELECT host, run_end, container, ts_ns, message, 'empty', '<empty>' FROM signed_lines WHERE len(tokens) = 0
