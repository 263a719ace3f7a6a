-- Seven-day rolling approval rate per dated day.
WITH clean AS (
SELECT application_id, event_time, customer_id, region_code, product_type,
       coalesce(requested_amount, 0.0) AS requested_amount, term_months, credit_score, risk_level,
       decision_status, coalesce(approved_amount, 0.0) AS approved_amount, channel, employee_review_flag,
       coalesce(processing_time_sec, 0.0) AS processing_time_sec,
       ts AS event_timestamp, CAST(ts AS DATE) AS event_date, strftime(ts, '%Y-%m') AS event_month,
       CAST(coalesce(decision_status = 'approved', false) AS INTEGER) AS is_approved,
       CAST(coalesce(decision_status = 'rejected', false) AS INTEGER) AS is_rejected,
       CAST(coalesce(decision_status = 'manual_review', false) AS INTEGER) AS is_manual_review
FROM (SELECT *, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts
      FROM applications) a
)
SELECT d.event_date, CAST(sum(c.n) AS BIGINT) AS applications_7d, CAST(sum(c.a) AS BIGINT) AS approved_7d,
       round(CAST(sum(c.a) AS DECIMAL(38,10)) / sum(c.n), 4)::DOUBLE AS rolling_approval_rate
FROM (SELECT DISTINCT event_date FROM clean WHERE event_date IS NOT NULL) d
JOIN (SELECT event_date, count(*) AS n, sum(is_approved) AS a FROM clean WHERE event_date IS NOT NULL GROUP BY event_date) c
  ON c.event_date BETWEEN d.event_date - INTERVAL 6 DAY AND d.event_date
GROUP BY d.event_date ORDER BY d.event_date
