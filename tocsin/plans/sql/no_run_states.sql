SELECT '' AS host, '' AS body WHERE false
