-- uses: signed_lines
SELECT host, run_end, signature AS pattern, count(*) AS line_count FROM signed_lines WHERE len(tokens) > 0 GROUP BY ALL
