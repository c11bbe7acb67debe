(SELECT code_index FROM ranks WHERE column_name = 'unique_carrier' AND code = unique_carrier) AS unique_carrier_encoded,
(SELECT code_index FROM ranks WHERE column_name = 'origin' AND code = origin) AS origin_encoded,
(SELECT code_index FROM ranks WHERE column_name = 'dest' AND code = dest) AS dest_encoded
