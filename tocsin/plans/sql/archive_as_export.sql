-- uses: merge_log_archive
SELECT '' AS site, host, container AS container_name, source, compose_service, ts_ns, message FROM merge_log_archive
