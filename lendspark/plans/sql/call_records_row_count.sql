-- Rows in the call table.
SELECT count(*) AS rows_count FROM call_records
