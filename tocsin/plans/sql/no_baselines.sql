SELECT '' AS host, '' AS pattern, NULL::DOUBLE AS avg_count, NULL::TIMESTAMP AS last_alert WHERE false
