"""Streaming and export reports: each runs its job into fresh folders and reads the result back.

The loan-event table is replayed as a stream from its Parquet archive with
`stream_table`, the same plan a Kafka subscription would feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators.applications import clean_applications
from lendspark.plans._inputs import cleaned
from lendspark.schemas import APPLICATION_SCHEMA, CLEAN_SCHEMA, FLAT_EVENT_SCHEMA, MESSAGE_SCHEMA
from lendspark.session import use_utc, work_dir
from lendspark.sources.parquet import read_committed_parts, read_date_range, write_partitioned
from lendspark.sources.tables import stream_table
from lendspark.streaming import events as stream_jobs
from lendspark.streaming.reviews import overdue_reviews_to_parquet
from lendspark.streaming.sessions import read_sessions, sessions_to_table
from lendspark.streaming.sinks import read_changelog


def _messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return stream_table(spark, tables_dir, "loan_messages", MESSAGE_SCHEMA)


def _applications_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return clean_applications(stream_table(spark, tables_dir, "applications", APPLICATION_SCHEMA))


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def loan_events_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the topic into a checkpointed flat Parquet folder; return its committed content."""
    output, checkpoint = _folders(spark, "flat-stream")
    stream_jobs.flatten_to_parquet(_messages_stream(spark, tables_dir), output, checkpoint)
    return read_committed_parts(spark, output, FLAT_EVENT_SCHEMA)


def stream_late_event_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the late-event alert stream; return the alert sink's rows."""
    output, checkpoint = _folders(spark, "late-alerts")
    stream_jobs.late_alerts_to_parquet(_messages_stream(spark, tables_dir), output, checkpoint)
    return spark.read.parquet(output)


def stream_decision_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the hourly decision counts; return the current count per hour and status."""
    output, checkpoint = _folders(spark, "hourly-decisions")
    stream_jobs.decision_counts_hourly(_messages_stream(spark, tables_dir), output, checkpoint)
    return read_changelog(spark, output, ["window_start", "decision_status"]).select(
        "window_start", "window_end", "decision_status", "messages_count")


def stream_running_totals_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the region totals; return the current totals per region."""
    output, checkpoint = _folders(spark, "region-totals")
    stream_jobs.running_totals_by_region(_messages_stream(spark, tables_dir), output, checkpoint)
    return read_changelog(spark, output, ["region_code"]).select(
        "region_code", "messages_count", "loan_amount_total")


def stream_document_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the document-status counts; return the current count per status."""
    output, checkpoint = _folders(spark, "document-status")
    stream_jobs.document_status_counts(_messages_stream(spark, tables_dir), output, checkpoint)
    return read_changelog(spark, output, ["document_status"]).select("document_status", "documents_count")


def stream_dedup_by_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the first-seen stream; return one row per application id."""
    output, checkpoint = _folders(spark, "dedup")
    stream_jobs.dedup_by_application(_messages_stream(spark, tables_dir), output, checkpoint)
    return spark.read.parquet(output)


def stream_upsert_latest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the keyed upsert; return the resolved table."""
    output, checkpoint = _folders(spark, "latest-events")
    stream_jobs.upsert_latest_events(_messages_stream(spark, tables_dir), output, checkpoint)
    return stream_jobs.read_latest_events(spark, output)


def stream_watermarked_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the watermarked window counts; return the finalized windows."""
    output, checkpoint = _folders(spark, "window-counts")
    stream_jobs.watermarked_window_counts(_messages_stream(spark, tables_dir), output, checkpoint)
    return spark.read.parquet(output)


def stream_customer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the applications into the sessions table; return each customer's sessions, to spot bursts of requests."""
    output, checkpoint = _folders(spark, "customer-sessions")
    sessions_to_table(_applications_stream(spark, tables_dir), output, checkpoint)
    return read_sessions(spark, output)


def stream_overdue_review_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the applications into the review alerts; return those in manual review for 72 hours without a decision."""
    output, checkpoint = _folders(spark, "overdue-reviews")
    overdue_reviews_to_parquet(_applications_stream(spark, tables_dir), output, checkpoint)
    return spark.read.parquet(output)


def _detail_parquet(spark: SparkSession, tables_dir: str, folder: str) -> str:
    path = f"{folder}/applications_cleaned"
    cleaned(spark, tables_dir).write.mode("overwrite").parquet(path)
    return path


def detail_csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned detail as Parquet, export its committed parts to CSV, read the CSV back."""
    from lendspark.plans.jobs import run_export
    from lendspark.sources.csv import read_csv_export
    base = work_dir(spark, "detail-export")
    run_export(spark, _detail_parquet(spark, tables_dir, base), f"{base}/csv", CLEAN_SCHEMA)
    return read_csv_export(spark, f"{base}/csv", CLEAN_SCHEMA)


def export_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns, names and MiB of the cleaned-detail CSV export."""
    from lendspark.plans.jobs import run_export
    base = work_dir(spark, "detail-export-summary")
    return run_export(spark, _detail_parquet(spark, tables_dir, base), f"{base}/csv", CLEAN_SCHEMA)


def flat_events_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the stream job, export its committed flat rows to CSV and read them back."""
    from lendspark.plans.jobs import run_export
    from lendspark.sources.csv import read_csv_export
    output, checkpoint = _folders(spark, "flat-export")
    stream_jobs.flatten_to_parquet(_messages_stream(spark, tables_dir), output, checkpoint)
    target = f"{output}-csv"
    run_export(spark, output, target, FLAT_EVENT_SCHEMA)
    return read_csv_export(spark, target, FLAT_EVENT_SCHEMA)


# The week read back after the partitioned write.
PARTITION_WEEK = (dt.date(2026, 6, 1), dt.date(2026, 6, 7))


def applications_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write cleaned applications partitioned by event_date, then read one week back by date range."""
    path = work_dir(spark, "applications-by-date")
    write_partitioned(cleaned(spark, tables_dir), path, ["event_date"])
    first, last = PARTITION_WEEK
    week = read_date_range(spark, path, "event_date", first, last, CLEAN_SCHEMA)
    return week.select(*CLEAN_SCHEMA.fieldNames())
