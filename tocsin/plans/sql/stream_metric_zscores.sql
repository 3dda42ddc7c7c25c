-- uses: metric_zscores
SELECT * FROM metric_zscores
