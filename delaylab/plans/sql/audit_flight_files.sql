WITH files AS (
    SELECT file_name,
           arg_min(line_text, line_no) = (SELECT string_agg(header_name, ',' ORDER BY field_no) FROM flight_fields)
               AS header_ok
    FROM flight_lines
    GROUP BY file_name
)
SELECT file_name, header_ok, count(verdict) AS n_lines,
       count(*) FILTER (verdict = 'blank') AS n_blank,
       count(*) FILTER (verdict = 'extra_header') AS n_extra_headers,
       count(*) FILTER (verdict = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       count(*) FILTER (verdict = 'good') AS n_good
FROM files LEFT JOIN ($judged_lines) USING (file_name)
GROUP BY file_name, header_ok
