-- Call rows with a missing or off-format call_time.
SELECT call_id, call_time, CASE WHEN call_time IS NULL THEN 'missing' ELSE 'bad_format' END AS issue
FROM call_records WHERE call_time IS NULL OR CASE WHEN regexp_full_match(call_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S') END IS NULL
