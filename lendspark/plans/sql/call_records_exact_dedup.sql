-- Distinct call rows with their copy counts.
SELECT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response,
       duration_sec, follow_up_required, count(*) AS copies
FROM call_records GROUP BY ALL
