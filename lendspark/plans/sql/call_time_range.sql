-- Earliest and latest call_time as text.
SELECT min(call_time COLLATE "C") AS min_call_time, max(call_time COLLATE "C") AS max_call_time FROM call_records
