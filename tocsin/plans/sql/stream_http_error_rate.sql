-- uses: http_error_rate
SELECT * FROM http_error_rate
