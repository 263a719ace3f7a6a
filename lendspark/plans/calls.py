"""Reports and jobs over call records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators import calls as ops
from lendspark.operators import quality, timelines
from lendspark.plans._inputs import cleaned, table
from lendspark.schemas import CALL_COLUMNS, CALL_SCHEMA
from lendspark.session import work_dir


def call_records_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-load check: rows in the call table."""
    return ops.row_count(table(spark, tables_dir, "call_records"))


def call_time_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-load check: smallest and largest call_time as text."""
    return ops.call_time_range(table(spark, tables_dir, "call_records"))


def calls_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-load check: calls per region, largest first."""
    return ops.calls_by_region(table(spark, tables_dir, "call_records"))


def calls_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-load check: calls and mean duration per status, largest first."""
    return ops.calls_by_status(table(spark, tables_dir, "call_records"))


def call_records_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post-load check: any ten rows of the call table."""
    return ops.preview(table(spark, tables_dir, "call_records").select(*CALL_COLUMNS), 10)


def campaign_response_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer and interest rates per campaign."""
    return ops.campaign_response_rates(table(spark, tables_dir, "call_records"))


def call_outcomes_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer and interest rates per hour of day and campaign, for scheduling calls."""
    return ops.call_outcomes_by_hour(table(spark, tables_dir, "call_records"))


def calls_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, talk time and follow-ups per call date and status."""
    return ops.calls_by_day(table(spark, tables_dir, "call_records"))


def top_clients_by_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 clients called most often, with their answered calls."""
    return ops.top_clients_by_calls(table(spark, tables_dir, "call_records"), 20)


def follow_up_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients needing a follow-up: how many records ask for one and the latest time."""
    return ops.follow_up_queue(table(spark, tables_dir, "call_records"))


def call_time_format_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call records whose call_time is missing or not a strict zero-padded time."""
    return quality.time_format_violations(table(spark, tables_dir, "call_records"), "call_id", "call_time")


def answered_duration_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and 90th percentile talk time of answered calls per campaign."""
    return ops.answered_duration_percentiles(table(spark, tables_dir, "call_records"))


def calls_with_region_approval_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call with its region's approval rate on the last earlier day with applications, to relate calls to decisions."""
    return timelines.with_region_approval_rate(table(spark, tables_dir, "call_records"), cleaned(spark, tables_dir))


def applications_after_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications that each call's region received in the 24 hours after it, to estimate what calling brings in."""
    return timelines.applications_after_calls(table(spark, tables_dir, "call_records"), cleaned(spark, tables_dir))


def call_records_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct call rows with their number of copies."""
    return quality.exact_duplicates(table(spark, tables_dir, "call_records"), CALL_COLUMNS)


def call_records_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the checked load into a fresh table folder; return the key violations (empty when loaded)."""
    from lendspark.plans.jobs import run_call_load
    out = work_dir(spark, "call-table")
    result = run_call_load(spark, table(spark, tables_dir, "call_records").select(*CALL_COLUMNS),
                           f"{out}/calls", f"{out}/snapshot", fail=False)
    return result.violations


def call_records_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the call table to CSV parts and read the copy back."""
    from lendspark.plans.jobs import snapshot_table
    from lendspark.sources.csv import read_csv_export
    out = work_dir(spark, "call-snapshot")
    snapshot_table(table(spark, tables_dir, "call_records").select(*CALL_COLUMNS), out)
    return read_csv_export(spark, out, CALL_SCHEMA)


def call_updates_checked_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check call_updates against call_records loaded as the table; append only when clean."""
    from lendspark.sources.keyed_table import checked_append
    path = f"{work_dir(spark, 'call-append')}/calls"
    table(spark, tables_dir, "call_records").select(*CALL_COLUMNS).write.parquet(path)
    return checked_append(spark, table(spark, tables_dir, "call_updates").select(*CALL_COLUMNS),
                          path, "call_id", CALL_SCHEMA, fail=False)


def call_updates_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge call_updates into a call table holding call_records; return the merged table."""
    from lendspark.plans.jobs import run_call_upsert
    out = work_dir(spark, "call-upsert")
    path = f"{out}/calls"
    table(spark, tables_dir, "call_records").select(*CALL_COLUMNS).write.parquet(path)
    merged_path = run_call_upsert(spark, table(spark, tables_dir, "call_updates").select(*CALL_COLUMNS),
                                  path, f"{out}/rejected")
    return spark.read.parquet(merged_path)


def call_updates_change_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per call id with one version in each table: which columns the update changes."""
    from lendspark.sources.keyed_table import change_report
    return change_report(table(spark, tables_dir, "call_records"), table(spark, tables_dir, "call_updates"),
                         "call_id", CALL_COLUMNS)
