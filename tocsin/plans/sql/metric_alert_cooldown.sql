-- uses: breach_candidates as candidates, cooldown_chain
SELECT *,
       (SELECT count(*) FROM candidates AS held
        WHERE held.site = alert.site AND held.metric_id = alert.metric_id
          AND held.ts > alert.ts AND held.ts < alert.ts + INTERVAL 900 SECOND) AS suppressed
FROM cooldown_chain AS alert
