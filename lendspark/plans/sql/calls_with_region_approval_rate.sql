-- Calls with the approval rate of their region on the last earlier day with applications.
WITH days AS (
  SELECT region_code, CAST(ts AS DATE) AS rate_date,
         round(CAST(count(*) FILTER (decision_status = 'approved') AS DECIMAL(38,10)) / count(*), 4)::DOUBLE AS approval_rate
  FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM applications) a
  WHERE region_code IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT call_id, call_time, region_code, CAST(CASE WHEN regexp_full_match(call_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(call_time, '%Y-%m-%d %H:%M:%S') END AS DATE) AS called
  FROM call_records
)
SELECT c.call_id, c.call_time, c.region_code, d.rate_date, d.approval_rate
FROM c ASOF LEFT JOIN days d ON c.region_code = d.region_code AND c.called > d.rate_date
