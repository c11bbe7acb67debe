SELECT * EXCLUDE (cancelled) FROM ($converted_year) WHERE cancelled = 0
