-- Customer sessions that end with a pause of more than one hour.
WITH a AS (
  SELECT customer_id, coalesce(requested_amount, 0.0) AS amount,
         CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM applications
), marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER w > INTERVAL 1 HOUR THEN 1 ELSE 0 END AS begins
  FROM a WHERE customer_id IS NOT NULL AND ts IS NOT NULL WINDOW w AS (PARTITION BY customer_id ORDER BY ts)
), numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY customer_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT customer_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS applications_count,
       sum(amount) AS requested_amount_total
FROM numbered GROUP BY customer_id, session
