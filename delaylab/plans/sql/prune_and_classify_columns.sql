SELECT column_name,
       list_position(string_split('$fields', ', '), column_name) AS field_no,
       CASE WHEN column_name NOT IN string_split('$allowed', ', ') THEN 'forbidden'
            WHEN column_name IN ($year_constants) THEN 'constant'
            WHEN column_name = 'cancelled' THEN 'filter'
            WHEN column_name = 'arr_delay' THEN 'target'
            WHEN column_name IN ('unique_carrier', 'origin', 'dest') THEN 'categorical'
            ELSE 'numerical' END AS column_role,
       column_name IN string_split('$allowed', ', ') AND column_name NOT IN ($year_constants) AS is_kept,
       column_type <> 'VARCHAR' AS has_number_type
FROM (DESCRIBE SELECT $fields FROM year_extract)
