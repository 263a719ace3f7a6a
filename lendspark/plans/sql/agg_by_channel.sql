-- Approval mart by channel and review flag.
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
SELECT channel, employee_review_flag,
       count(*) AS applications_count,
       CAST(sum(is_approved) AS BIGINT) AS approved_count,
       CAST(sum(is_rejected) AS BIGINT) AS rejected_count,
       CAST(sum(is_manual_review) AS BIGINT) AS manual_review_count,
       round(CAST(CAST(avg(requested_amount) AS VARCHAR) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_requested_amount,
       round(CAST(CAST(avg(approved_amount) AS VARCHAR) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_approved_amount,
       round(CAST(CAST(avg(credit_score) AS VARCHAR) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_credit_score,
       round(CAST(CAST(avg(processing_time_sec) AS VARCHAR) AS DECIMAL(38,10)), 2)::DOUBLE AS avg_processing_time_sec,
       round(CAST(sum(is_approved) AS DECIMAL(38,10)) / count(*), 4)::DOUBLE AS approval_rate
FROM clean
GROUP BY channel, employee_review_flag
