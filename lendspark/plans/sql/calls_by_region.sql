-- Calls per region, largest first.
SELECT region_code, count(*) AS calls_count FROM call_records GROUP BY region_code ORDER BY calls_count DESC
