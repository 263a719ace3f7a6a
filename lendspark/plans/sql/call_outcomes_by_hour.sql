-- Answered and interested shares of calls per hour of day and campaign.
WITH c AS (
  SELECT campaign_type, call_status = 'answered' AS answered, client_response = 'interested' AS interested,
         CASE WHEN regexp_full_match(call_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN CAST(hour(try_strptime(call_time, '%Y-%m-%d %H:%M:%S')) AS INTEGER) END AS call_hour
  FROM call_records
)
SELECT call_hour, campaign_type, count(*) AS calls_count, count(*) FILTER (answered) AS answered_count,
       count(*) FILTER (answered AND interested) AS interested_count,
       round(count(*) FILTER (answered) / count(*), 4) AS answer_rate,
       round(count(*) FILTER (answered AND interested) / nullif(count(*) FILTER (answered), 0), 4) AS interest_rate
FROM c GROUP BY 1, 2
