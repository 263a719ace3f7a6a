-- Exact median and 90th percentile talk time of answered calls.
SELECT campaign_type, count(*) AS answered_calls,
       quantile_cont(duration_sec, 0.5) AS median_duration_sec, quantile_cont(duration_sec, 0.9) AS p90_duration_sec
FROM call_records WHERE call_status = 'answered' AND duration_sec IS NOT NULL GROUP BY campaign_type
