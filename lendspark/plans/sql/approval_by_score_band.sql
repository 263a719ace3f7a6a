-- Approval share per 50-point credit-score band and product.
SELECT CAST(floor(credit_score / 50.0) * 50 AS BIGINT) AS score_from, product_type, count(*) AS applications_count,
       count(*) FILTER (decision_status = 'approved') AS approved_count,
       round(count(*) FILTER (decision_status = 'approved') / count(*), 4) AS approval_rate
FROM applications GROUP BY 1, 2
