-- uses: signature_counts as pattern_counts, no_baselines as saved_baselines, baseline_walk
SELECT host, run_end, pattern AS signature, line_count, avg_before, avg_after, outcome FROM baseline_walk
