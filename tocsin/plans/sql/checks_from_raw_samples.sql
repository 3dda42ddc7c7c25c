-- uses: raw_check_candidates as candidates, cooldown_chain
SELECT * FROM cooldown_chain
