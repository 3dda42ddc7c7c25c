-- uses: silences
SELECT host, run_end, container, host_empty, 'CRITICAL' AS severity,
       'Container ''' || container || ''' has stopped sending logs. It was active in the previous run but sent 0 logs'
           || ' in the last 5 minutes. Container may have crashed or stopped.' AS message
FROM silences
