-- Follows every pattern of pattern_counts through its runs, starting from saved_baselines.
WITH RECURSIVE turns AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY host, pattern ORDER BY run_end) AS turn FROM pattern_counts
), walk AS (
    SELECT host, pattern, 0::BIGINT AS turn, NULL::VARCHAR AS outcome, NULL::DOUBLE AS avg_before,
           avg_count AS avg_after, last_alert
    FROM turns LEFT JOIN saved_baselines USING (host, pattern)
    WHERE turn = 1
    UNION ALL
    SELECT host, pattern, turn, verdict, average,
           CASE WHEN verdict = 'cooldown' THEN average
                ELSE coalesce(average * 0.8::DOUBLE + line_count * 0.2::DOUBLE, line_count) END,
           if(verdict IN ('new_template', 'spike'), run_end, last_alert)
    FROM (
        SELECT turns.*, avg_after AS average, last_alert,
               CASE WHEN epoch_us(run_end) - epoch_us(last_alert) < 1800000000 THEN 'cooldown'
                    WHEN avg_after IS NULL THEN if(line_count >= 3, 'new_template', 'learned')
                    ELSE if(line_count > 3 * avg_after AND line_count > 10, 'spike', 'normal') END AS verdict
        FROM walk JOIN turns ON turns.host = walk.host AND turns.pattern = walk.pattern AND turns.turn = walk.turn + 1
    )
)
SELECT * FROM turns JOIN walk USING (host, pattern, turn)
