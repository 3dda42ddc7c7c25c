-- uses: remediation_plan_job
SELECT plan.host, run_end, container, planned_action,
       row_number() OVER (PARTITION BY plan.host, run_end, container, planned_action ORDER BY ts_ns DESC, message)::INT
           AS place,
       ts_ns, message
FROM remediation_plan_job AS plan
JOIN clean_log_lines AS line ON line.host = plan.host AND container = subject AND ts < run_end
WHERE planned_action IN ('dump_50', 'dump_100')
QUALIFY place <= if(planned_action = 'dump_50', 50, 100)
