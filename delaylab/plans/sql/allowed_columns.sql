SELECT record_id, $allowed FROM year_extract
