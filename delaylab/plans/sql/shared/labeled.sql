-- The usable flights of the table typed with their features, given the codes' ranks.
SELECT *, arr_delay AS label,
       list_concat(
           [$numeric_predictors, unique_carrier_encoded, origin_encoded, dest_encoded],
           part_of_day_vec, [is_weekend], season_vec, [daily_flight_volume]
       )::DOUBLE[] AS features
FROM (SELECT *, $encoded_codes FROM ($derived))
WHERE $is_usable
