-- Quarantined applications with the first failing rule.
SELECT * FROM (
  SELECT *, CASE WHEN application_id IS NULL THEN 'missing_id'
                 WHEN (CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                            THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END) IS NULL THEN 'bad_time'
                 WHEN coalesce(decision_status NOT IN ('approved', 'rejected', 'manual_review'), true) THEN 'bad_status'
            END AS reason
  FROM applications) x
WHERE reason IS NOT NULL
