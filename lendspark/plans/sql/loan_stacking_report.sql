-- Per application, the customer's other applications in the seven days before.
WITH filed AS (
  SELECT customer_id, application_id, min(ts) AS applied_at, arg_min(amount, (ts, -amount)) AS requested_amount
  FROM (SELECT customer_id, application_id, coalesce(requested_amount, 0.0) AS amount,
               CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM applications) a
  WHERE customer_id IS NOT NULL AND application_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, application_id, applied_at, requested_amount, count(*) OVER w AS prior_applications_7d,
       coalesce(sum(requested_amount) OVER w, 0.0) AS prior_amount_7d
FROM filed WINDOW w AS (PARTITION BY customer_id ORDER BY epoch(applied_at)::BIGINT RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
