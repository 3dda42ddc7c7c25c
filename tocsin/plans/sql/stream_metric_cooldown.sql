-- uses: breach_candidates as candidates, cooldown_chain
SELECT * FROM cooldown_chain
