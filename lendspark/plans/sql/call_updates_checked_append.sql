-- Key violations across existing and incoming call rows.
SELECT call_id, sum(e)::BIGINT AS existing_rows, sum(i)::BIGINT AS incoming_rows
FROM (SELECT call_id, 1 AS e, 0 AS i FROM call_records UNION ALL SELECT call_id, 0, 1 FROM call_updates) s
GROUP BY call_id HAVING call_id IS NULL OR count(*) > 1
