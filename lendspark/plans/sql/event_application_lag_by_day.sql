-- Exact median and 95th percentile of the seconds from submission to first arrival, per UTC submission day.
WITH m AS (
  SELECT decode(value) AS v, "timestamp" FROM loan_messages WHERE value IS NOT NULL
), p AS (
  SELECT "timestamp", CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v ELSE '0' END) = 'OBJECT'
                           THEN v ELSE '{}' END AS j
  FROM m
), e AS (
  SELECT json_extract_string(j, '$.application_id') AS application_id, json_extract_string(j, '$.submitted_at') AS s, "timestamp"
  FROM p
), t AS (
  SELECT application_id, "timestamp",
    CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)')
         THEN try_strptime(substr(s, 1, 19), '%Y-%m-%dT%H:%M:%S')
              - to_minutes(CASE WHEN substr(s, 20) = 'Z' THEN 0
                                ELSE (CASE WHEN substr(s, 20, 1) = '-' THEN -1 ELSE 1 END)
                                     * (CAST(substr(s, 21, 2) AS INTEGER) * 60
                                        + coalesce(TRY_CAST(nullif(substr(s, 23, 2), '') AS INTEGER), 0)) END)
    END AS submitted_at
  FROM e
), events AS (
  SELECT submitted_at, (epoch_us(min("timestamp")) - epoch_us(submitted_at)) / 1e6 AS delay
  FROM t WHERE application_id IS NOT NULL AND submitted_at IS NOT NULL GROUP BY application_id, submitted_at
)
SELECT CAST(submitted_at AS DATE) AS submitted_date, count(*) AS events_count,
       quantile_cont(delay, 0.5) AS median_delay_sec, quantile_cont(delay, 0.95) AS p95_delay_sec
FROM events GROUP BY 1
