-- Periods in which each application kept one decision status.
WITH records AS (
  SELECT application_id, ts, max(decision_status) AS status
  FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                       THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts
        FROM applications) a
  WHERE application_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
), compared AS (
  SELECT *, lag(status) OVER w AS earlier, row_number() OVER w AS n
  FROM records WINDOW w AS (PARTITION BY application_id ORDER BY ts)
)
SELECT application_id, ts AS valid_from, lead(ts) OVER (PARTITION BY application_id ORDER BY ts) AS valid_to,
       status AS decision_status
FROM compared WHERE n = 1 OR status IS DISTINCT FROM earlier
