-- uses: ingest_log_responses
SELECT * FROM ingest_log_responses
