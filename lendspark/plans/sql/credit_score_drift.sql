-- Population stability index of credit scores per month against May 2026, one row added to every band.
WITH scores AS (
  SELECT strftime(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m') AS event_month, floor(credit_score / 50.0) AS band
  FROM applications
  WHERE regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND credit_score IS NOT NULL),
counts AS (SELECT event_month, band, count(*) AS n FROM scores WHERE event_month IS NOT NULL GROUP BY ALL),
months AS (SELECT event_month, sum(n)::BIGINT AS total FROM counts GROUP BY 1),
bands AS (SELECT band, count(*) OVER () AS bands FROM (SELECT DISTINCT band FROM counts)),
shares AS (
  SELECT event_month, band, total, (coalesce(n, 0) + 1) / (total + bands) AS share
  FROM months CROSS JOIN bands LEFT JOIN counts USING (event_month, band))
SELECT p.event_month, p.total AS applications_count, sum((p.share - r.share) * ln(p.share / r.share)) AS stability_index
FROM shares p JOIN shares r ON r.band = p.band AND r.event_month = '2026-05' GROUP BY ALL
