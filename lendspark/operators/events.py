"""Loan-event messages: decoding, flattening and message-level reports.

Every operator here takes a DataFrame with the columns of Spark's Kafka
source (key, value, topic, partition, offset, timestamp, timestampType), so
the same plan runs on a live topic stream, a bounded topic read, or an
archive of messages in Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.functions.jsonlines import JSON_OPTIONS, one_object
from lendspark.functions.messages import documents_count, payload_text
from lendspark.functions.messages import processed_at as processing_time
from lendspark.functions.times import ISO_ZONED_FORMAT, iso_zoned_time
from lendspark.schemas import EVENT_SCHEMA, FLAT_EVENT_COLUMNS

# A payload is blank when it has no character other than JSON white space.
NON_BLANK = r"[^ \t\r\n]"
CORRUPT_COLUMN = "_corrupt_record"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Message metadata as kafka_* columns and the value as UTF-8 text; the key is dropped."""
    return messages.select(
        F.col("topic").alias("kafka_topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        payload_text("value").alias("raw_json"))


def drop_blank_payloads(decoded: DataFrame) -> DataFrame:
    """Drop messages whose value is NULL, empty or only white space.

    This is the filter that `from_json(...) IS NOT NULL` expresses, written on
    the raw text so the JSON is parsed once, after the filter.
    """
    return decoded.where(F.col("raw_json").rlike(NON_BLANK))


# How Spark's reader writes a number, boolean, list or object that it finds in a text field.
NON_TEXT_VALUE = r"(?m)^(?:[\[{]|(?:true|false|NaN|[-+]?INF|[-+]?Infinity|[-+.0-9eE]+)$)"


def _texts(value: Column, kind: T.StructType) -> list[Column]:
    """All text fields below a parsed value, those in lists as lists."""
    found = []
    for f in kind.fields:
        inner = f.dataType.elementType if isinstance(f.dataType, T.ArrayType) else f.dataType
        if isinstance(inner, T.StructType):
            found += _texts(value[f.name], inner)
        elif isinstance(inner, T.StringType):
            found.append(value[f.name])
    return found


def _kinds_kept(kind: T.DataType) -> T.DataType:
    """The type with a VARIANT in place of every text, so that the kind of each value can be told."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _kinds_kept(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_kinds_kept(kind.elementType))
    return T.VariantType() if isinstance(kind, T.StringType) else kind


def _only_texts(value: Column, kind: T.DataType) -> Column:
    """A value parsed as `_kinds_kept(kind)` in its own type; text fields that held anything else are NULL."""
    if isinstance(kind, T.StructType):
        fields = [_only_texts(value[f.name], f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _only_texts(x, kind.elementType))
    if isinstance(kind, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))
    return value


def _with_parses(decoded: DataFrame) -> DataFrame:
    """Add `_lenient`, the parsed payload, and `event`, the same without text fields that hold other values.

    Spark's reader keeps a number or list in a text field as its text. The few
    payloads with a text that may come from one are parsed again in a way that tells.

    The parse is the costly step, so it must run once per message. It is
    produced by a one-element `inline` generator: the optimizer does not push
    a filter on generated columns below the generator, so a later filter on
    an event field (say `submitted_at IS NOT NULL`) cannot copy the parse into
    the scan's filter and run it twice.
    """
    raw = F.col("raw_json")
    parsed = decoded.select("*", F.inline(F.array(F.struct(
        one_object(raw, EVENT_SCHEMA).alias("_lenient")))))
    exact = _only_texts(one_object(raw, _kinds_kept(EVENT_SCHEMA)), EVENT_SCHEMA).cast(EVENT_SCHEMA)
    plain = F.when(F.col("_lenient").isNotNull(), F.struct(*[F.col("_lenient")[f.name].alias(f.name)
                                                              for f in EVENT_SCHEMA.fields])).cast(EVENT_SCHEMA)
    doubtful = F.concat_ws("\n", *_texts(F.col("_lenient"), EVENT_SCHEMA)).rlike(NON_TEXT_VALUE)
    return parsed.select(*decoded.columns, F.inline(F.array(F.struct(
        plain.alias("_lenient"), F.when(doubtful, exact).otherwise(plain).alias("event")))))


def with_event(decoded: DataFrame) -> DataFrame:
    """Add `event`, the payload `raw_json` parsed against the event shape.

    A payload that is not exactly one JSON object gives NULL; a field of the
    wrong type is NULL alone; unknown fields are ignored.
    """
    return _with_parses(decoded).drop("_lenient")


def message_fields(iso_format: str = ISO_ZONED_FORMAT) -> list[Column]:
    """Event fields lifted from the parsed `event` struct, at message grain."""
    e = F.col("event")
    return [
        e["application_id"].alias("application_id"),
        e["customer"]["customer_id"].alias("customer_id"),
        e["customer"]["region"].alias("region_code"),
        e["loan"]["amount"].alias("loan_amount"),
        e["loan"]["term_months"].alias("loan_term_months"),
        e["scoring"]["score"].alias("scoring_score"),
        e["scoring"]["risk_level"].alias("scoring_risk_level"),
        documents_count(e["documents"]).alias("documents_count"),
        e["decision_status"].alias("decision_status"),
        iso_zoned_time(e["submitted_at"], iso_format).alias("submitted_at"),
    ]


def parsed_messages(messages: DataFrame, iso_format: str = ISO_ZONED_FORMAT) -> DataFrame:
    """One row per non-blank message: event fields plus kafka_* metadata and the parsed documents."""
    parsed = with_event(drop_blank_payloads(decode_messages(messages)))
    return parsed.select(*message_fields(iso_format), F.col("event")["documents"].alias("documents"),
                         "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp")


def explode_documents(parsed: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """One row per listed document; one NULL-document row for an empty, NULL or missing list."""
    stamp = processed_at if processed_at is not None else processing_time()
    exploded = parsed.select("*", F.explode_outer("documents").alias("doc"))
    return exploded.select(
        "application_id", "customer_id", "region_code", "loan_amount", "loan_term_months",
        "scoring_score", "scoring_risk_level",
        F.col("doc")["type"].alias("document_type"),
        F.col("doc")["status"].alias("document_status"),
        "documents_count", "decision_status", "submitted_at",
        "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp",
        stamp.cast("timestamp").alias("processed_at"))


def flatten_loan_events(messages: DataFrame, processed_at: Column | None = None,
                        iso_format: str = ISO_ZONED_FORMAT) -> DataFrame:
    """Messages -> one row per (message, document), 17 columns.

    Narrow transformations only (filter, parse, generate, project): the plan
    has no shuffle, so it is valid unchanged for a batch or a stream.
    """
    return explode_documents(parsed_messages(messages, iso_format), processed_at).select(*FLAT_EVENT_COLUMNS)


def parse_for_strict_split(messages: DataFrame) -> DataFrame:
    """Non-blank messages with their parse and a malformed flag.

    Malformed: not one JSON object, or a known field holding a value of the
    wrong type. The reader notes values it could not convert in a column of
    its own, and a text field with another value differs between the parses.
    """
    schema = T.StructType(EVENT_SCHEMA.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    read = F.from_json("raw_json", schema, {**JSON_OPTIONS, "columnNameOfCorruptRecord": CORRUPT_COLUMN})
    parsed = _with_parses(drop_blank_payloads(decode_messages(messages)))
    noted = parsed.select("*", F.inline(F.array(F.struct(read.alias("_read")))))
    return noted.withColumn(
        "_malformed", F.col("event").isNull() | F.col("_read")[CORRUPT_COLUMN].isNotNull()
        | ~F.col("event").eqNullSafe(F.col("_lenient"))).drop("_lenient", "_read")


def split_parsed(parsed: DataFrame, processed_at: Column | None = None,
                 iso_format: str = ISO_ZONED_FORMAT) -> tuple[DataFrame, DataFrame]:
    """(flat rows of well-formed messages, quarantine rows) from `parse_for_strict_split`."""
    good = parsed.where(~F.col("_malformed")).select(
        *message_fields(iso_format), F.col("event")["documents"].alias("documents"),
        "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp")
    flat = explode_documents(good, processed_at).select(*FLAT_EVENT_COLUMNS)
    quarantine = parsed.where(F.col("_malformed")).select(
        "kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp", "raw_json")
    return flat, quarantine


def flatten_loan_events_strict(messages: DataFrame, processed_at: Column | None = None,
                               iso_format: str = ISO_ZONED_FORMAT) -> tuple[DataFrame, DataFrame]:
    """(flat rows of well-formed messages, quarantine of malformed messages).

    A message is malformed when its value is not one JSON object or a known
    field holds a value of the wrong type. The quarantine keeps topic,
    partition, offset and the raw text.
    """
    return split_parsed(parse_for_strict_split(messages), processed_at, iso_format)


def message_replays(messages: DataFrame) -> DataFrame:
    """Application ids found in two or more messages, with payload and broker-time spread.

    Payloads are compared by the SHA-256 of their bytes. The distinct count first collapses
    equal (id, payload) pairs map-side, so a hot re-sent id shrinks to its
    few distinct payloads before the shuffle by id.
    """
    decoded = messages.select(F.sha2("value", 256).alias("digest"), "timestamp",
                              F.col("value").cast("string").alias("raw_json"))
    keyed = (with_event(drop_blank_payloads(decoded))
             .select(F.col("event")["application_id"].alias("application_id"), "timestamp", "digest")
             .where(F.col("application_id").isNotNull()))
    return (keyed.groupBy("application_id").agg(
        F.count(F.lit(1)).alias("messages_count"),
        F.count_distinct("digest").alias("distinct_payloads"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"))
        .where(F.col("messages_count") >= 2))


LATEST_EVENT_COLUMNS = [
    "application_id", "customer_id", "region_code", "loan_amount", "loan_term_months",
    "scoring_score", "scoring_risk_level", "documents_count", "decision_status", "submitted_at",
    "kafka_partition", "kafka_offset", "kafka_timestamp",
]


def recency_key() -> Column:
    """Order of message arrival: broker time, then partition, then offset."""
    return F.struct("kafka_timestamp", "kafka_partition", "kafka_offset")


def latest_per_application(parsed: DataFrame) -> DataFrame:
    """For each application id, the fields of its most recently received message.

    `max_by` merges map-side, so a re-sent hot id costs one partial row per
    input partition rather than all of its messages in one task.
    """
    keyed = parsed.where(F.col("application_id").isNotNull())
    fields = [c for c in LATEST_EVENT_COLUMNS if c != "application_id"]
    latest = keyed.groupBy("application_id").agg(
        F.max_by(F.struct(*fields), recency_key()).alias("_latest"))
    return latest.select("application_id", *[F.col("_latest")[c].alias(c) for c in fields])


def latest_event_per_application(messages: DataFrame) -> DataFrame:
    """Fields of each application's most recently received message."""
    return latest_per_application(parsed_messages(messages))


LATE_THRESHOLD_SECONDS = 86400


def late_events(parsed: DataFrame, threshold_seconds: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Messages that reached the topic more than `threshold_seconds` after submission."""
    lag_micros = F.unix_micros("kafka_timestamp") - F.unix_micros("submitted_at")
    return (parsed.where(F.col("submitted_at").isNotNull()
                         & (lag_micros > F.lit(threshold_seconds * 1_000_000)))
            .select("kafka_partition", "kafka_offset", "application_id", "submitted_at",
                    "kafka_timestamp", F.floor(lag_micros / 1_000_000).cast("bigint").alias("lag_seconds")))


def late_events_report(messages: DataFrame, threshold_seconds: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Messages that reached the topic more than the threshold after submission."""
    return late_events(parsed_messages(messages), threshold_seconds)


def topic_offset_summary(messages: DataFrame) -> DataFrame:
    """Per topic partition: counts, offset range, missing offsets, broker time range, NULL values and keys."""
    agg = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages_count"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("key").isNull(), 1)).alias("null_keys"))
    return agg.select(
        F.col("topic").alias("kafka_topic"), F.col("partition").alias("kafka_partition"),
        "messages_count", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages_count")).alias("missing_offsets"),
        "first_timestamp", "last_timestamp", "null_values", "null_keys")


def offset_range(messages: DataFrame, ranges: dict[int, tuple[int, int]] | tuple[int, int]) -> DataFrame:
    """Messages whose offset lies in [start, end) of their partition.

    `ranges` maps partition -> (start, end), or is one (start, end) for every
    partition. The predicate is on plain columns, so it reaches the Parquet
    scan of an archive as pushed filters.
    """
    if isinstance(ranges, tuple):
        start, end = ranges
        return messages.where((F.col("offset") >= start) & (F.col("offset") < end))
    cond = F.lit(False)
    for part, (start, end) in ranges.items():
        cond = cond | ((F.col("partition") == part) & (F.col("offset") >= start) & (F.col("offset") < end))
    return messages.where(cond)


def event_risk_level_mismatches(parsed: DataFrame) -> DataFrame:
    """Messages whose scoring risk level differs, as exact text, from the band of their score.

    Message grain (documents not split); re-sent messages are listed each time.
    """
    from lendspark.functions.status import risk_band
    return (parsed.where(F.col("scoring_score").isNotNull() & F.col("scoring_risk_level").isNotNull())
            .select("kafka_partition", "kafka_offset", "application_id", "scoring_score", "scoring_risk_level",
                    risk_band("scoring_score").alias("expected_risk_level"))
            .where(F.col("scoring_risk_level") != F.col("expected_risk_level")))


def document_verification(parsed: DataFrame) -> DataFrame:
    """Per application, the document statuses of its most recently received message.

    The latest message is chosen as in `latest_per_application` (one
    map-side-merged `max_by`); its document list is then counted with array
    functions, so documents are never exploded or shuffled.
    """
    keyed = parsed.where(F.col("application_id").isNotNull())
    latest = keyed.groupBy("application_id").agg(
        F.max_by(F.struct("documents_count", "documents"), recency_key()).alias("_latest"))
    docs = F.col("_latest")["documents"]

    def with_status(status):
        return F.coalesce(F.size(F.filter(docs, lambda d: d["status"] == status)), F.lit(0)).cast("int")

    counted = latest.select(
        "application_id",
        F.col("_latest")["documents_count"].alias("documents_count"),
        with_status("verified").alias("verified_documents"),
        with_status("pending").alias("pending_documents"),
        with_status("rejected").alias("rejected_documents"))
    return counted.withColumn(
        "all_verified",
        (F.col("documents_count") > 0) & (F.col("verified_documents") == F.col("documents_count")))
