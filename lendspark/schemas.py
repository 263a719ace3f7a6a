"""Fixed schemas of the three lending inputs and of the derived tables."""

from pyspark.sql import types as T

# Applications: 14 columns, bound by position when read from CSV.
APPLICATION_SCHEMA = T.StructType([
    T.StructField("application_id", T.StringType()),
    T.StructField("event_time", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("requested_amount", T.DoubleType()),
    T.StructField("term_months", T.IntegerType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("decision_status", T.StringType()),
    T.StructField("approved_amount", T.DoubleType()),
    T.StructField("channel", T.StringType()),
    T.StructField("employee_review_flag", T.BooleanType()),
    T.StructField("processing_time_sec", T.DoubleType()),
])
APPLICATION_COLUMNS = [f.name for f in APPLICATION_SCHEMA.fields]

# Columns that cleaning appends to the 14 application columns.
CLEAN_EXTRA_SCHEMA = T.StructType([
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("event_month", T.StringType()),
    T.StructField("is_approved", T.IntegerType()),
    T.StructField("is_rejected", T.IntegerType()),
    T.StructField("is_manual_review", T.IntegerType()),
])
CLEAN_SCHEMA = T.StructType(APPLICATION_SCHEMA.fields + CLEAN_EXTRA_SCHEMA.fields)
CLEAN_COLUMNS = [f.name for f in CLEAN_SCHEMA.fields]

# Call records: 9 columns, keyed by call_id.
CALL_SCHEMA = T.StructType([
    T.StructField("call_id", T.StringType()),
    T.StructField("call_time", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("campaign_type", T.StringType()),
    T.StructField("call_status", T.StringType()),
    T.StructField("client_response", T.StringType()),
    T.StructField("duration_sec", T.IntegerType()),
    T.StructField("follow_up_required", T.BooleanType()),
])
CALL_COLUMNS = [f.name for f in CALL_SCHEMA.fields]

# Loan event JSON, applied on read.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
])
EVENT_SCHEMA = T.StructType([
    T.StructField("application_id", T.StringType()),
    T.StructField("customer", T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("region", T.StringType()),
    ])),
    T.StructField("loan", T.StructType([
        T.StructField("amount", T.IntegerType()),
        T.StructField("term_months", T.IntegerType()),
    ])),
    T.StructField("scoring", T.StructType([
        T.StructField("score", T.IntegerType()),
        T.StructField("risk_level", T.StringType()),
    ])),
    T.StructField("documents", T.ArrayType(DOCUMENT_SCHEMA)),
    T.StructField("decision_status", T.StringType()),
    T.StructField("submitted_at", T.StringType()),
])

# Records of a message topic, in the column layout of Spark's Kafka source.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One row per (message, document).
FLAT_EVENT_SCHEMA = T.StructType([
    T.StructField("application_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("loan_amount", T.IntegerType()),
    T.StructField("loan_term_months", T.IntegerType()),
    T.StructField("scoring_score", T.IntegerType()),
    T.StructField("scoring_risk_level", T.StringType()),
    T.StructField("document_type", T.StringType()),
    T.StructField("document_status", T.StringType()),
    T.StructField("documents_count", T.IntegerType()),
    T.StructField("decision_status", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("kafka_topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("processed_at", T.TimestampType()),
])
FLAT_EVENT_COLUMNS = [f.name for f in FLAT_EVENT_SCHEMA.fields]

# Lines of a text file, with their position.
LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])
