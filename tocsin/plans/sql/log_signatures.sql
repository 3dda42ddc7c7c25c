-- uses: signed_lines
SELECT signature, left(md5(signature), 8) AS signature_id, len(tokens)::INT AS token_count, count(*) AS line_count,
       count(DISTINCT host) AS hosts, min(ts_ns) AS first_ts_ns
FROM signed_lines
WHERE len(tokens) > 0
GROUP BY ALL
