-- Merged call table: incoming rows win; ambiguous ids left out.
WITH d AS (
  SELECT DISTINCT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response,
         duration_sec, follow_up_required, 0 AS src FROM call_records
  UNION
  SELECT DISTINCT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response,
         duration_sec, follow_up_required, 1 AS src FROM call_updates
), k AS (
  SELECT call_id FROM d WHERE call_id IS NOT NULL GROUP BY call_id
  HAVING count(*) FILTER (WHERE src = 0) <= 1 AND count(*) FILTER (WHERE src = 1) <= 1
)
SELECT call_id, call_time, client_id, region_code, campaign_type, call_status, client_response, duration_sec,
       follow_up_required, CASE WHEN src = 1 THEN 'updates' ELSE 'records' END AS source
FROM d JOIN k USING (call_id)
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY src DESC) = 1
