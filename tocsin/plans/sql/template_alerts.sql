-- uses: template_patterns as pattern_counts, no_baselines as saved_baselines, baseline_walk
SELECT host, run_end, template_id, outcome AS alert_type, if(outcome = 'spike', 'ERROR', 'WARNING') AS severity,
       template, line_count, trunc(avg_before)::BIGINT AS avg_count, containers, sample_line,
       if(outcome = 'spike', format('Log pattern spiked to {}x (normal: ~{}x)', line_count, avg_count),
          format('New log pattern never seen before appeared {}x', line_count)) AS message
FROM baseline_walk
WHERE outcome IN ('new_template', 'spike')
