WITH headers AS (SELECT file_name, arg_min(line_text, line_no) AS header FROM flight_lines GROUP BY file_name),
fields AS (
    SELECT file_name, unnest(string_split(header, ',')) AS header_name,
           generate_subscripts(string_split(header, ','), 1)::INTEGER AS field_no
    FROM headers
),
pieces AS (
    SELECT file_name, unnest(string_split(line_text, ',')) AS piece,
           generate_subscripts(string_split(line_text, ','), 1) AS field_no
    FROM flight_lines JOIN headers USING (file_name)
    WHERE trim(line_text, ' ') <> '' AND line_text <> header
),
widths AS (
    SELECT *,
           CASE WHEN TRY_CAST(regexp_extract(piece, '^[+-]?[0-9]+$') AS INTEGER) IS NOT NULL THEN 1
                WHEN TRY_CAST(regexp_extract(piece, '^[+-]?[0-9]+$') AS BIGINT) IS NOT NULL THEN 2
                WHEN regexp_full_match(piece, '$decimal') THEN 3
                ELSE 4 END AS width
    FROM pieces
    WHERE piece <> ''
)
SELECT file_name, fields.field_no, header_name,
       ['int', 'bigint', 'double', 'string'][coalesce(max(width), 4)] AS plain_type,
       ['int', 'bigint', 'double', 'string'][coalesce(max(width) FILTER (piece <> 'NA'), 4)] AS type_without_na
FROM fields LEFT JOIN widths USING (file_name, field_no)
GROUP BY file_name, fields.field_no, header_name
