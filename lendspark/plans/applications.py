"""Reports over loan applications."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.operators import applications as ops
from lendspark.operators import approx, charts, customers, marts, ml, quality, timelines
from lendspark.plans._inputs import cleaned, table
from lendspark.schemas import APPLICATION_COLUMNS
from lendspark.session import work_dir


def clean_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every application row with parsed time, day, month, decision flags and zero-filled measures."""
    return cleaned(spark, tables_dir)


def agg_by_region_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval mart by region, product and risk level."""
    return marts.agg_by_region_product(cleaned(spark, tables_dir))


def agg_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily approval mart, sorted by date with unparsed times first."""
    return marts.agg_by_day(cleaned(spark, tables_dir))


def agg_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval mart by channel and employee review flag."""
    return marts.agg_by_channel(cleaned(spark, tables_dir))


def agg_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly approval mart, sorted by month with unparsed times first."""
    return marts.agg_by_month(cleaned(spark, tables_dir))


def risk_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk band of every application derived from its credit score alone."""
    return ops.with_risk_band(table(spark, tables_dir, "applications"))


def risk_level_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applications whose stored risk level disagrees with their score's band."""
    return ops.risk_level_mismatches(table(spark, tables_dir, "applications"))


def applications_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated application ids, telling pure duplicates from conflicting versions."""
    return quality.key_violations_with_versions(
        table(spark, tables_dir, "applications"), "application_id", APPLICATION_COLUMNS)


def applications_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs, blank texts and distinct values per applications column."""
    return quality.column_profile(table(spark, tables_dir, "applications").select(*APPLICATION_COLUMNS))


def applications_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the quarantine split into a fresh folder and return the quarantined rows with reasons."""
    from lendspark.plans.jobs import run_quarantine
    out = work_dir(spark, "applications-quarantine")
    usable_path, quarantine_path = run_quarantine(table(spark, tables_dir, "applications"), out)
    return spark.read.parquet(quarantine_path).select(*APPLICATION_COLUMNS, "reason")


def decision_status_values_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw decision spellings: rows, recognized or not, and their normal form."""
    return ops.decision_status_profile(table(spark, tables_dir, "applications"))


def applications_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard chart: distinct applications per decision status."""
    return charts.applications_by_status(cleaned(spark, tables_dir))


def applications_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard chart: distinct applications per event date."""
    return charts.applications_by_day(cleaned(spark, tables_dir))


def approval_by_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard chart: mean approval flag times 100 per risk level."""
    return charts.approval_by_risk(cleaned(spark, tables_dir))


def avg_amount_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard chart: mean zero-filled requested amount per product type."""
    return charts.avg_amount_by_product(cleaned(spark, tables_dir))


def daily_approval_rate_rolling_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling rows, approvals and approval rate per dated day."""
    return marts.rolling_approval_rate(cleaned(spark, tables_dir), days=7)


def applications_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer rows, distinct applications, approvals, requested total and time span."""
    return customers.applications_by_customer(cleaned(spark, tables_dir))


def top_customers_by_requested_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 customers with the largest requested total, ranked."""
    return customers.top_customers_by_requested_amount(table(spark, tables_dir, "applications"), n=100)


def approval_by_score_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval rate per 50-point credit-score band and product."""
    return ops.approval_by_score_band(cleaned(spark, tables_dir))


def application_decision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From when until when each application held each decision status."""
    return ops.decision_history(cleaned(spark, tables_dir))


def decision_backlog_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many applications stand in each decision status at the end of each day, to follow the review backlog."""
    return timelines.backlog_by_day(ops.decision_history(cleaned(spark, tables_dir)))


def approval_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approval counts and rates by region, product and channel with all subtotals, for drill-down reports."""
    return marts.approval_cube(cleaned(spark, tables_dir), ["region_code", "product_type", "channel"])


def largest_requests_by_region_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five applications with the largest requested amount per region and product, for review by a credit officer."""
    return ops.largest_requests(table(spark, tables_dir, "applications"), ["region_code", "product_type"])


def loan_stacking_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each application with the others its customer filed in the seven days before, to detect loan stacking."""
    return timelines.loan_stacking(cleaned(spark, tables_dir))


def customer_return_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers who first applied in one month apply again in each later month."""
    return customers.return_cohorts(cleaned(spark, tables_dir))


# The month that later credit scores are compared with.
REFERENCE_MONTH = "2026-05"


def credit_score_drift(spark: SparkSession, tables_dir: str, reference_month: str = REFERENCE_MONTH) -> DataFrame:
    """Monthly population stability index of credit scores, to check that score-based rules still fit."""
    return ops.credit_score_drift(cleaned(spark, tables_dir), reference_month)


def review_workload_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewed applications, their processing hours and manual-review decisions per date."""
    return marts.review_workload_by_day(cleaned(spark, tables_dir))


def approx_distinct_applications_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct applications per event date."""
    return approx.approx_distinct(cleaned(spark, tables_dir), "event_date", "application_id",
                                  "approx_applications")


def approx_distinct_customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch estimate of distinct customers per region code."""
    return approx.approx_distinct(table(spark, tables_dir, "applications"), "region_code", "customer_id",
                                  "approx_customers")


def approx_processing_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile processing time per channel."""
    rows = table(spark, tables_dir, "applications").where(
        F.col("processing_time_sec").isNotNull() & ~F.isnan("processing_time_sec"))
    return approx.approx_quantiles(rows, "channel", "processing_time_sec", [0.5, 0.9, 0.99],
                                   ["p50_sec", "p90_sec", "p99_sec"], "rows_count")


AUDIT_SEED = 20260501


def stratified_sample_by_status(spark: SparkSession, tables_dir: str, seed: int = AUDIT_SEED) -> DataFrame:
    """Repeatable audit sample: 1% approved, 5% rejected and manual review, 10% the rest."""
    rows = table(spark, tables_dir, "applications").select(
        *APPLICATION_COLUMNS, F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return approx.stratified_sample(rows, "decision_status", approx.AUDIT_FRACTIONS, approx.AUDIT_OTHER_FRACTION, seed,
                                    ["_file", "_row"])


# Applications dated before this day train the classifier; later ones are scored.
CLASSIFIER_CUTOFF = dt.date(2026, 7, 1)


def approval_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on earlier applications, save the model, score later ones."""
    clean = cleaned(spark, tables_dir)
    model = ml.train_approval_model(clean, CLASSIFIER_CUTOFF, work_dir(spark, "approval-model"))
    return ml.score_approvals(model, clean, CLASSIFIER_CUTOFF)


def customer_segments_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """k-means segments of customers by application behaviour."""
    return ml.customer_segments(cleaned(spark, tables_dir), k=5)


def applications_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed application rows from a table of raw CSV lines, cells bound by position."""
    from lendspark.sources.csv import parse_csv_lines
    return parse_csv_lines(table(spark, tables_dir, "application_csv"))


def applications_csv_lost_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Filled cells per file and column that the typed scan loses, so that senders can mend their files."""
    from lendspark.sources.csv import lost_cells
    return lost_cells(table(spark, tables_dir, "application_csv"))
