-- Answer and interest rates per campaign.
SELECT campaign_type, count(*) AS calls_count,
       count(*) FILTER (WHERE call_status = 'answered') AS answered_count,
       count(*) FILTER (WHERE call_status = 'answered' AND client_response = 'interested') AS interested_count,
       round(CAST(count(*) FILTER (WHERE call_status = 'answered') AS DECIMAL(38,10)) / count(*), 4)::DOUBLE AS answer_rate,
       round(CAST(count(*) FILTER (WHERE call_status = 'answered' AND client_response = 'interested') AS DECIMAL(38,10))
             / nullif(count(*) FILTER (WHERE call_status = 'answered'), 0), 4)::DOUBLE AS interest_rate
FROM call_records GROUP BY campaign_type
