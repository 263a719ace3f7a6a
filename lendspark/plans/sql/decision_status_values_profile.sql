-- Raw decision spellings, recognized or not, and their normal form.
SELECT decision_status, count(*) AS rows_count,
       coalesce(decision_status IN ('approved', 'rejected', 'manual_review'), false) AS recognized,
       lower(regexp_replace(regexp_replace(decision_status,
             '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''),
             '[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '')) AS normalized
FROM applications GROUP BY decision_status
