-- uses: signed_lines
-- Every line with tokens, the template that it took, and that template's slot in its bucket.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT host, run_end, container, ts_ns, message, tokens,
           dense_rank() OVER (ORDER BY host, run_end, len(tokens), tokens[1]) AS bucket,
           row_number() OVER (PARTITION BY host, run_end, len(tokens), tokens[1] ORDER BY ts_ns, container, message)
               AS turn
    FROM signed_lines
    WHERE len(tokens) > 0
), walk AS (
    SELECT DISTINCT bucket, 0::BIGINT AS turn, []::VARCHAR[][] AS held, NULL::BIGINT AS slot, NULL::VARCHAR[] AS took
    FROM turns
    UNION ALL
    SELECT bucket, turn, if(slot IS NULL, held, held[:slot - 1] || [took] || held[slot + 1:]), slot, took
    FROM (
        SELECT bucket, turn, held,
               CASE WHEN best IS NOT NULL THEN best WHEN len(held) < 100 THEN len(held) + 1 END AS slot,
               list_transform(tokens, lambda token, i: if(best IS NULL OR token = held[best][i], token, '<*>')) AS took
        FROM (
            SELECT *, if(list_max(agreed) * 5 >= len(tokens) * 2, list_position(agreed, list_max(agreed)), NULL) AS best
            FROM (
                SELECT turns.*, held,
                       list_transform(held, lambda template: len(list_filter(
                           template, lambda token, i: token = tokens[i] OR '<*>' IN (token, tokens[i])))) AS agreed
                FROM walk JOIN turns ON turns.bucket = walk.bucket AND turns.turn = walk.turn + 1
            )
        )
    )
)
SELECT turns.*, slot, array_to_string(took, ' ') AS template FROM walk JOIN turns USING (bucket, turn)
