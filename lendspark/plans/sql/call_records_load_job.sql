-- Key violations that stop the call load.
SELECT call_id, count(*) AS rows_count FROM call_records GROUP BY call_id
HAVING call_id IS NULL OR count(*) > 1
