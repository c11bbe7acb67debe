SELECT * EXCLUDE (cancelled)
FROM (SELECT file_name, $allowed FROM ($parsed_lines))
WHERE cancelled = 0 AND arr_delay IS NOT NULL AND distance IS NOT NULL
