-- Approval counts and rates for every combination of region, product and channel, with subtotals.
SELECT region_code, product_type, channel, grouping(region_code) = 1 AS all_regions, grouping(product_type) = 1 AS all_products,
       grouping(channel) = 1 AS all_channels, count(*) AS applications_count,
       count(*) FILTER (decision_status = 'approved') AS approved_count,
       round(CAST(count(*) FILTER (decision_status = 'approved') AS DECIMAL(38,10)) / count(*), 4)::DOUBLE AS approval_rate
FROM applications GROUP BY CUBE (region_code, product_type, channel)
