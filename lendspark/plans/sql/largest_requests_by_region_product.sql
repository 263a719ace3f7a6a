-- The five largest requests per region and product, each application once.
WITH a AS (
  SELECT region_code, product_type, application_id, max(requested_amount) AS requested_amount FROM applications
  WHERE application_id IS NOT NULL AND requested_amount IS NOT NULL GROUP BY 1, 2, 3
)
SELECT region_code, product_type,
       CAST(row_number() OVER (PARTITION BY region_code, product_type
                               ORDER BY requested_amount DESC, application_id) AS INTEGER) AS request_rank,
       application_id, requested_amount
FROM a QUALIFY request_rank <= 5
