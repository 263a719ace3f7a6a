-- Applications and approvals in the region of each call within 24 hours after it.
WITH a AS (
  SELECT region_code, ts, count(*) AS n, count(*) FILTER (decision_status = 'approved') AS approved
  FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM applications) t
  WHERE region_code IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT *, CASE WHEN regexp_full_match(call_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S') END AS called FROM call_records
), counted AS (
  SELECT m.region_code, m.called, CAST(coalesce(sum(n), 0) AS BIGINT) AS n, CAST(coalesce(sum(approved), 0) AS BIGINT) AS approved
  FROM (SELECT DISTINCT region_code, called FROM c WHERE region_code IS NOT NULL AND called IS NOT NULL) m
  LEFT JOIN a ON a.region_code = m.region_code AND a.ts > m.called AND a.ts <= m.called + INTERVAL 24 HOUR
  GROUP BY 1, 2
)
SELECT c.call_id, c.call_time, c.region_code, c.campaign_type, c.call_status, n AS applications_24h, approved AS approved_24h
FROM c LEFT JOIN counted ON c.region_code = counted.region_code AND c.called = counted.called
