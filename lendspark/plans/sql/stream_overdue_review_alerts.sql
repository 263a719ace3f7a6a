-- Applications whose first manual review saw no approval or rejection within 72 hours, if the data go on after that.
WITH events AS (
  SELECT application_id, decision_status, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AT TIME ZONE 'UTC' AS moment FROM applications
  WHERE application_id IS NOT NULL AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')),
waits AS (
  SELECT application_id, min(moment) AS waiting_since, min(moment) + INTERVAL 72 HOUR AS due_at
  FROM events WHERE decision_status = 'manual_review' AND moment IS NOT NULL GROUP BY 1)
SELECT * FROM waits w
WHERE due_at < (SELECT max(moment) FROM events) AND NOT EXISTS (
  SELECT 1 FROM events e WHERE e.application_id = w.application_id AND e.decision_status IN ('approved', 'rejected')
    AND e.moment > w.waiting_since AND e.moment <= w.due_at)
