-- Risk band of each application from its credit score.
SELECT application_id, credit_score,
       CASE WHEN credit_score >= 720 THEN 'low' WHEN credit_score >= 620 THEN 'medium'
            WHEN credit_score IS NOT NULL THEN 'high' END AS risk_band
FROM applications
