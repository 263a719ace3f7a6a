-- NULL or repeated application ids with their distinct versions.
SELECT application_id, sum(n)::BIGINT AS rows_count, count(*) AS distinct_rows
FROM (SELECT application_id, event_time, customer_id, region_code, product_type, requested_amount, term_months,
             credit_score, risk_level, decision_status, approved_amount, channel, employee_review_flag,
             processing_time_sec, count(*) AS n
      FROM applications GROUP BY ALL) d
GROUP BY application_id HAVING application_id IS NULL OR sum(n) > 1
