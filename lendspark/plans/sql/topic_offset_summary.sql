-- Per topic partition: counts, offset range, gaps, broker time range, NULL values and keys.
SELECT topic AS kafka_topic, "partition" AS kafka_partition, count(*) AS messages_count,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(*) FILTER (WHERE key IS NULL) AS null_keys
FROM loan_messages GROUP BY topic, "partition"
