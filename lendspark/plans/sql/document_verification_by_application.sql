-- Document statuses of each application's most recently received message.
WITH flat AS (
WITH m AS (
  SELECT decode(value) AS v, topic, "partition", "offset", "timestamp"
  FROM loan_messages
  WHERE value IS NOT NULL AND NOT regexp_full_match(decode(value), '[ \t\r\n]*')
), p AS (
  SELECT *, CASE WHEN ok THEN v ELSE '{}' END AS j
  FROM (SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) END = 'OBJECT', false) AS ok FROM m) q
), e AS (
  SELECT
    CASE WHEN ok THEN json_extract_string(j, '$.application_id') END AS application_id,
    CASE WHEN ok AND json_type(j, '$.customer') = 'OBJECT' THEN json_extract_string(j, '$.customer.customer_id') END AS customer_id,
    CASE WHEN ok AND json_type(j, '$.customer') = 'OBJECT' THEN json_extract_string(j, '$.customer.region') END AS region_code,
    CASE WHEN ok AND json_type(j, '$.loan.amount') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.loan.amount')::VARCHAR AS INTEGER) END AS loan_amount,
    CASE WHEN ok AND json_type(j, '$.loan.term_months') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.loan.term_months')::VARCHAR AS INTEGER) END AS loan_term_months,
    CASE WHEN ok AND json_type(j, '$.scoring.score') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(j, '$.scoring.score')::VARCHAR AS INTEGER) END AS scoring_score,
    CASE WHEN ok AND json_type(j, '$.scoring') = 'OBJECT' THEN json_extract_string(j, '$.scoring.risk_level') END AS scoring_risk_level,
    CASE WHEN ok AND json_type(j, '$.documents') = 'ARRAY' THEN json_extract(j, '$.documents') END AS docs,
    CASE WHEN ok THEN json_extract_string(j, '$.decision_status') END AS decision_status,
    CASE WHEN ok THEN json_extract_string(j, '$.submitted_at') END AS submitted_text,
    topic AS kafka_topic, "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS kafka_timestamp
  FROM p
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(submitted_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}([0-9]{2})?)')
         THEN try_strptime(substr(submitted_text, 1, 19), '%Y-%m-%dT%H:%M:%S')
              - to_minutes(CASE WHEN substr(submitted_text, 20) = 'Z' THEN 0
                                ELSE (CASE WHEN substr(submitted_text, 20, 1) = '-' THEN -1 ELSE 1 END)
                                     * (CAST(substr(submitted_text, 21, 2) AS INTEGER) * 60
                                        + coalesce(TRY_CAST(nullif(substr(submitted_text, 23, 2), '') AS INTEGER), 0)) END)
    END AS submitted_at
  FROM e
)
SELECT application_id, customer_id, region_code, loan_amount, loan_term_months, scoring_score,
       scoring_risk_level,
       json_extract_string(d, '$.type') AS document_type,
       json_extract_string(d, '$.status') AS document_status,
       CAST(CASE WHEN docs IS NULL THEN -1 ELSE json_array_length(docs) END AS INTEGER) AS documents_count,
       decision_status, submitted_at, kafka_topic, kafka_partition, kafka_offset, kafka_timestamp,
       CAST(NULL AS TIMESTAMP) AS processed_at
FROM (SELECT *, unnest(CASE WHEN docs IS NULL OR json_array_length(docs) = 0 THEN [NULL::JSON]
                            ELSE json_extract(docs, '$[*]') END) AS d
      FROM t) x
), latest AS (
  SELECT application_id, kafka_partition, kafka_offset, documents_count FROM (SELECT DISTINCT application_id, scoring_score, scoring_risk_level, documents_count,
         kafka_partition, kafka_offset, kafka_timestamp
  FROM flat) m
  WHERE application_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC) = 1
)
SELECT l.application_id, l.documents_count,
       CAST(count(*) FILTER (WHERE f.document_status = 'verified') AS INTEGER) AS verified_documents,
       CAST(count(*) FILTER (WHERE f.document_status = 'pending') AS INTEGER) AS pending_documents,
       CAST(count(*) FILTER (WHERE f.document_status = 'rejected') AS INTEGER) AS rejected_documents,
       l.documents_count > 0 AND count(*) FILTER (WHERE f.document_status = 'verified') = l.documents_count AS all_verified
FROM latest l JOIN flat f ON f.kafka_partition = l.kafka_partition AND f.kafka_offset = l.kafka_offset
GROUP BY l.application_id, l.documents_count
