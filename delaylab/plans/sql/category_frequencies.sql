WITH counted AS (FROM flights WHERE cancelled = 0)
SELECT column_name, code, n_rows, code_index FROM ($ranks) WHERE column_name IN ('unique_carrier', 'origin', 'dest')
