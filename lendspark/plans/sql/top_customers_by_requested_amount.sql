-- The 100 customers with the largest requested total.
SELECT CAST(row_number() OVER (ORDER BY requested_amount_total DESC, customer_id COLLATE "C") AS INTEGER) AS amount_rank,
       customer_id, requested_amount_total, applications_count
FROM (SELECT customer_id, coalesce(sum(requested_amount), 0.0) AS requested_amount_total, count(*) AS applications_count
      FROM applications WHERE customer_id IS NOT NULL GROUP BY customer_id) c
ORDER BY amount_rank LIMIT 100
