-- The 20 most-called clients.
SELECT CAST(row_number() OVER (ORDER BY calls_count DESC, client_id COLLATE "C") AS INTEGER) AS call_rank,
       client_id, calls_count, answered_count
FROM (SELECT client_id, count(*) AS calls_count, count(*) FILTER (WHERE call_status = 'answered') AS answered_count
      FROM call_records WHERE client_id IS NOT NULL GROUP BY client_id) c
ORDER BY call_rank LIMIT 20
