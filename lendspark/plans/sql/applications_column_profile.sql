-- Rows, NULLs, blank texts and distinct non-NULL values per applications column.
SELECT 'application_id' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE application_id IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(application_id, '[ \t\r\n]*')) AS BIGINT) AS blank_count, count(DISTINCT application_id) AS distinct_count
FROM applications
UNION ALL
SELECT 'event_time' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE event_time IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(event_time, '[ \t\r\n]*')) AS BIGINT) AS blank_count, count(DISTINCT event_time) AS distinct_count
FROM applications
UNION ALL
SELECT 'customer_id' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE customer_id IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(customer_id, '[ \t\r\n]*')) AS BIGINT) AS blank_count, count(DISTINCT customer_id) AS distinct_count
FROM applications
UNION ALL
SELECT 'region_code' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE region_code IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(region_code, '[ \t\r\n]*')) AS BIGINT) AS blank_count, count(DISTINCT region_code) AS distinct_count
FROM applications
UNION ALL
SELECT 'product_type' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE product_type IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(product_type, '[ \t\r\n]*')) AS BIGINT) AS blank_count, count(DISTINCT product_type) AS distinct_count
FROM applications
UNION ALL
SELECT 'requested_amount' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE requested_amount IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count, count(DISTINCT requested_amount) AS distinct_count
FROM applications
UNION ALL
SELECT 'term_months' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE term_months IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count, count(DISTINCT term_months) AS distinct_count
FROM applications
UNION ALL
SELECT 'credit_score' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE credit_score IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count, count(DISTINCT credit_score) AS distinct_count
FROM applications
UNION ALL
SELECT 'risk_level' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE risk_level IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(risk_level, '[ \t\r\n]*')) AS BIGINT) AS blank_count, count(DISTINCT risk_level) AS distinct_count
FROM applications
UNION ALL
SELECT 'decision_status' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE decision_status IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(decision_status, '[ \t\r\n]*')) AS BIGINT) AS blank_count, count(DISTINCT decision_status) AS distinct_count
FROM applications
UNION ALL
SELECT 'approved_amount' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE approved_amount IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count, count(DISTINCT approved_amount) AS distinct_count
FROM applications
UNION ALL
SELECT 'channel' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE channel IS NULL) AS null_count,
       CAST(count(*) FILTER (WHERE regexp_full_match(channel, '[ \t\r\n]*')) AS BIGINT) AS blank_count, count(DISTINCT channel) AS distinct_count
FROM applications
UNION ALL
SELECT 'employee_review_flag' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE employee_review_flag IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count, count(DISTINCT employee_review_flag) AS distinct_count
FROM applications
UNION ALL
SELECT 'processing_time_sec' AS column_name, count(*) AS rows_count, count(*) FILTER (WHERE processing_time_sec IS NULL) AS null_count,
       CAST(0 AS BIGINT) AS blank_count, count(DISTINCT processing_time_sec) AS distinct_count
FROM applications
