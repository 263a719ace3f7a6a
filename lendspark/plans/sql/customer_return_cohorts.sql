-- Customers by month of first application who apply again in later months.
WITH months AS (
  SELECT DISTINCT customer_id, strftime(ts, '%Y-%m') AS event_month
  FROM (SELECT customer_id, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts FROM applications) a
  WHERE customer_id IS NOT NULL AND ts IS NOT NULL
), cohorts AS (SELECT customer_id, min(event_month) AS cohort_month FROM months GROUP BY 1
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_month, event_month, cohort_size, count(*) AS active_customers,
       round(CAST(count(*) AS DECIMAL(38,10)) / cohort_size, 4)::DOUBLE AS return_rate
FROM months JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY 1, 2, 3
