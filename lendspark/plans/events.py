"""Reports over loan-event messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators import approx, charts
from lendspark.operators import events as ops
from lendspark.operators.fields import field_profile
from lendspark.operators.latency import arrival_delays, delay_percentiles
from lendspark.operators.regions import region_activity_summary as region_summary
from lendspark.plans._inputs import flat_events, message_rows, table
from lendspark.session import work_dir


def flatten_loan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (message, listed document) with lifted fields and kafka_* metadata."""
    return flat_events(spark, tables_dir)


def flatten_events_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows of well-formed messages; malformed ones are written to a quarantine folder."""
    from lendspark.plans.jobs import run_strict_flatten
    out = work_dir(spark, "strict-flatten")
    flat_path, _ = run_strict_flatten(table(spark, tables_dir, "loan_messages"), out)
    return spark.read.parquet(flat_path)


def events_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard chart: distinct loan applications per scoring risk level."""
    return charts.events_by_risk(flat_events(spark, tables_dir))


def documents_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard chart: flat rows with an application id per document status."""
    return charts.documents_by_status(flat_events(spark, tables_dir))


def documents_by_type_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows and distinct applications per document type and status."""
    return charts.documents_by_type_status(flat_events(spark, tables_dir))


def event_decisions_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct applications and flat rows per UTC submission day and decision status."""
    return charts.event_decisions_by_day(flat_events(spark, tables_dir))


def message_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications published in two or more messages, with payload and time spread."""
    return ops.message_replays(table(spark, tables_dir, "loan_messages"))


def latest_event_per_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state per loan application from its latest message."""
    return ops.latest_per_application(message_rows(spark, tables_dir))


def late_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that reached the topic more than 24 hours after submission."""
    return ops.late_events(message_rows(spark, tables_dir))


def event_application_lag_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 95th percentile seconds from submission to first arrival, per submission day."""
    return delay_percentiles(arrival_delays(message_rows(spark, tables_dir)),
                             {"median_delay_sec": 0.5, "p95_delay_sec": 0.95})


def topic_offset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: counts, offset range, gaps, time range, NULL values and keys."""
    return ops.topic_offset_summary(table(spark, tables_dir, "loan_messages"))


def approx_loan_amount_quantiles_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the loan amount per scoring risk level, at message grain."""
    rows = message_rows(spark, tables_dir).where(F.col("loan_amount").isNotNull())
    return approx.approx_quantiles(rows, "scoring_risk_level", "loan_amount", [0.25, 0.5, 0.75],
                                   ["q25_amount", "q50_amount", "q75_amount"], "messages_count")


def region_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Application rows, event applications and call rows per region code."""
    return region_summary(table(spark, tables_dir, "applications"), flat_events(spark, tables_dir),
                          table(spark, tables_dir, "call_records"))


# Offsets reprocessed per partition by the backfill report: [start, end).
BACKFILL_OFFSETS = (10, 10_000)


def loan_events_offset_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reflatten one offset range of every partition into a flat folder in one commit."""
    from lendspark.plans.jobs import run_offset_backfill
    out = work_dir(spark, "offset-backfill")
    run_offset_backfill(table(spark, tables_dir, "loan_messages"), BACKFILL_OFFSETS, out)
    return spark.read.parquet(out)


def event_risk_level_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan-event messages whose scoring risk level disagrees with the band of their score."""
    return ops.event_risk_level_mismatches(message_rows(spark, tables_dir))


def document_verification_by_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document statuses of each application's latest event and whether all are verified."""
    return ops.document_verification(message_rows(spark, tables_dir))


def loan_event_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field in the raw loan events with its JSON types, to notice those that the event schema drops."""
    return field_profile(table(spark, tables_dir, "loan_messages"))
