-- Calls and mean duration per status, largest first.
SELECT call_status, count(*) AS calls_count, avg(duration_sec) AS avg_duration_sec FROM call_records GROUP BY call_status ORDER BY calls_count DESC
