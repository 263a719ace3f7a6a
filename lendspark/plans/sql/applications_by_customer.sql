-- Per-customer application history.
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
SELECT customer_id, count(*) AS applications_count, count(DISTINCT application_id) AS distinct_applications,
       CAST(sum(is_approved) AS BIGINT) AS approved_count, sum(requested_amount) AS requested_amount_total,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at
FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id
