-- uses: log_alert_job
WITH assessed AS (
    SELECT *,
           if(alert_type = 'silent_container',
              coalesce((SELECT status FROM container_states AS look
                        WHERE look.host = alert.host AND container_name = subject AND status IS NOT NULL
                          AND epoch_us(observed_at) <= epoch_us(run_end)
                        ORDER BY observed_at DESC, status DESC LIMIT 1), 'not_found'),
              NULL) AS container_status
    FROM log_alert_job AS alert
)
SELECT host, run_end, alert_type, subject,
       unnest(if(container_status IN ('exited', 'dead'), ['restart'], [])
              || if(container_status = 'not_found', ['note_missing'], [])
              || if(container_status = 'running', ['dump_50'], [])
              || if(severity = 'CRITICAL', ['dump_100'], [])
              || if(alert_type = 'spike', ['collect_stats'], [])) AS planned_action,
       severity, containers AS target, container_status, left(coalesce(sample_line, message), 200) AS detail
FROM assessed
