"""Reports and the publish job over outgoing JSON-lines event files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import lines as ops
from lendspark.plans._inputs import table
from lendspark.session import work_dir


def invalid_json_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event lines that would stop a publish, with the reason."""
    return ops.invalid_json_lines(table(spark, tables_dir, "loan_event_lines"))


def keyed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid non-empty event line as a keyed message with its byte size."""
    return ops.keyed_messages(table(spark, tables_dir, "loan_event_lines"))


def payload_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, payload bytes and MiB of the valid event lines."""
    return ops.payload_stats(ops.keyed_messages(table(spark, tables_dir, "loan_event_lines")))


def loan_events_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and publish into a Parquet outbox topic; return the published messages."""
    from lendspark.plans.jobs import run_publish
    out = work_dir(spark, "publish")
    result = run_publish(spark, table(spark, tables_dir, "loan_event_lines"), outbox=f"{out}/topic",
                         report_dir=f"{out}/report")
    return result.messages
