-- Columns that call_updates changes, per call id with one distinct row in each table.
WITH o AS (
  SELECT * FROM (SELECT DISTINCT * FROM call_records) d
  WHERE call_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY call_id) = 1
), n AS (
  SELECT * FROM (SELECT DISTINCT * FROM call_updates) d
  WHERE call_id IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY call_id) = 1
)
SELECT call_id, changed_columns, CAST(len(changed_columns) AS INTEGER) AS changes_count
FROM (
  SELECT o.call_id,
         list_filter([
           CASE WHEN o.call_time IS DISTINCT FROM n.call_time THEN 'call_time' END,
           CASE WHEN o.client_id IS DISTINCT FROM n.client_id THEN 'client_id' END,
           CASE WHEN o.region_code IS DISTINCT FROM n.region_code THEN 'region_code' END,
           CASE WHEN o.campaign_type IS DISTINCT FROM n.campaign_type THEN 'campaign_type' END,
           CASE WHEN o.call_status IS DISTINCT FROM n.call_status THEN 'call_status' END,
           CASE WHEN o.client_response IS DISTINCT FROM n.client_response THEN 'client_response' END,
           CASE WHEN o.duration_sec IS DISTINCT FROM n.duration_sec THEN 'duration_sec' END,
           CASE WHEN o.follow_up_required IS DISTINCT FROM n.follow_up_required THEN 'follow_up_required' END
         ], lambda x: x IS NOT NULL) AS changed_columns
  FROM o JOIN n ON o.call_id = n.call_id
) c
