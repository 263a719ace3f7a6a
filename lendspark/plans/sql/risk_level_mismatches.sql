-- Applications whose stored risk level differs from their score's band.
SELECT * FROM (
  SELECT application_id, credit_score, risk_level,
         CASE WHEN credit_score >= 720 THEN 'low' WHEN credit_score >= 620 THEN 'medium' ELSE 'high' END AS expected_risk_level
  FROM applications WHERE credit_score IS NOT NULL AND risk_level IS NOT NULL) x
WHERE risk_level <> expected_risk_level
