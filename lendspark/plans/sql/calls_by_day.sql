-- Calls, talk time and follow-ups per call date and status.
SELECT CAST(CASE WHEN regexp_full_match(call_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S') END AS DATE) AS call_date, call_status,
       count(*) AS calls_count, CAST(coalesce(sum(duration_sec), 0) AS BIGINT) AS duration_total_sec,
       count(*) FILTER (WHERE follow_up_required) AS follow_ups
FROM call_records GROUP BY 1, 2
