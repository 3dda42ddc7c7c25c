-- uses: timed_lines
-- DuckDB's word boundaries and digits are ASCII only, so the Unicode ones are spelled out.
SELECT *,
       regexp_matches(message, '(?i)exception|traceback')::INT AS is_exception,
       regexp_matches(message, '(?i)(^|[^\pL\pM\p{Nd}_])error($|[^\pL\pM\p{Nd}_])')::INT AS is_error,
       regexp_matches(message, '(?i)critical|fatal|panic')::INT AS is_critical,
       regexp_matches(message, '(?i)(^|[^\pL\pM\p{Nd}_])warn(ing)?($|[^\pL\pM\p{Nd}_])')::INT AS is_warning,
       regexp_matches(message, '(?i)(connection|connect).{0,30}(failed|refused|timeout|timed out|no route)')::INT
           AS is_connection_fail,
       regexp_matches(message, '(?i)no route to host|network is unreachable')::INT AS is_no_route,
       regexp_matches(message, '(?i)timeout|timed out|deadline exceeded')::INT AS is_timeout,
       regexp_matches(message, '(?i)out of memory|OOMKilled|MemoryError|cannot allocate')::INT AS is_oom,
       regexp_matches(message, '(?i)segmentation fault|segfault|signal 11')::INT AS is_segfault,
       regexp_matches(message, '(?i)permission denied|access denied|EACCES')::INT AS is_permission,
       regexp_matches(message, '(?i)no space left|disk full|I/O error|input/output error')::INT AS is_disk,
       regexp_matches(message, '(?i)HTTP [45]\p{Nd}{2}|status.?code.?[45]\p{Nd}{2}')::INT AS is_http_error,
       regexp_matches(message, '(?i)restarting|container.*restart|restart.*container')::INT AS is_restart,
       regexp_matches(message, '(?i)File ".*\.py", line \p{Nd}+')::INT AS is_stacktrace,
       regexp_matches(message, '(?i)\[tcp @|tcp://.*(failed|error|refused)')::INT AS is_tcp_error
FROM timed_lines
