-- Each line after a file's first, with its fields read as text, ints and doubles, and its verdict.
WITH pieces AS (
    SELECT *, [nullif(nullif(piece, ''), 'NA') FOR piece IN string_split(line_text, ',')] AS texts,
           (SELECT list(data_type ORDER BY field_no) FROM flight_fields) AS types
    FROM flight_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
),
numbers AS (
    SELECT *, [TRY_CAST(regexp_extract(piece, '^[+-]?[0-9]+$') AS INTEGER) FOR piece IN texts] AS ints,
           [TRY_CAST(regexp_extract(piece, '^$decimal$') AS DOUBLE) FOR piece IN texts] AS doubles
    FROM pieces
)
SELECT *,
       CASE WHEN trim(line_text, ' ') = '' THEN 'blank'
            WHEN line_text = (SELECT string_agg(header_name, ',' ORDER BY field_no) FROM flight_fields)
                THEN 'extra_header'
            WHEN len(texts) <> 29 THEN 'wrong_width'
            WHEN list_bool_or([
                texts[i] IS NOT NULL
                AND (types[i] = 'int' AND ints[i] IS NULL OR types[i] = 'double' AND doubles[i] IS NULL)
                FOR i IN range(1, 30)
            ]) THEN 'bad_number'
            ELSE 'good' END AS verdict
FROM numbers
