-- Clients with follow-up calls and the latest one.
SELECT client_id, count(*) AS follow_up_calls, max(CASE WHEN regexp_full_match(call_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S') END) AS last_follow_up_time
FROM call_records WHERE client_id IS NOT NULL AND follow_up_required GROUP BY client_id
