"""Dashboard aggregates: one dimension and one measure per chart.

Distinct counts are exact. Spark plans a single `count(DISTINCT id)` as an
aggregate on (key, id) shuffled by both columns, then a count per key, so a
dominant key does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_applications_by(df: DataFrame, key: str, out: str = "applications_count") -> DataFrame:
    """Distinct non-NULL application_id values per value of `key` (NULL is its own group)."""
    return df.groupBy(key).agg(F.count_distinct("application_id").alias(out))


def applications_by_status(clean: DataFrame) -> DataFrame:
    """Distinct applications per decision status."""
    return distinct_applications_by(clean, "decision_status")


def applications_by_day(clean: DataFrame) -> DataFrame:
    """Distinct applications per event date."""
    return distinct_applications_by(clean, "event_date")


def approval_pct():
    """Calculated field: the approval flag as 0 or 100."""
    return F.col("is_approved") * 100


def approval_by_risk(clean: DataFrame) -> DataFrame:
    """Mean of the approval flag times 100 per risk level, unrounded."""
    return clean.groupBy("risk_level").agg(F.avg(approval_pct()).cast("double").alias("approval_rate_pct"))


def avg_amount_by_product(clean: DataFrame) -> DataFrame:
    """Unrounded mean of the zero-filled requested amount per product type."""
    return clean.groupBy("product_type").agg(F.avg("requested_amount").alias("avg_requested_amount"))


def events_by_risk(flat: DataFrame) -> DataFrame:
    """Distinct loan applications per scoring risk level over flat event rows."""
    return distinct_applications_by(flat, "scoring_risk_level")


def documents_by_status(flat: DataFrame) -> DataFrame:
    """Flat rows with an application id per document status; not deduplicated."""
    return flat.groupBy("document_status").agg(F.count("application_id").alias("documents_count"))


def documents_by_type_status(flat: DataFrame) -> DataFrame:
    """Flat rows and distinct applications per (document type, document status)."""
    return flat.groupBy("document_type", "document_status").agg(
        F.count(F.lit(1)).alias("flat_rows"),
        F.count_distinct("application_id").alias("applications_count"))


def event_decisions_by_day(flat: DataFrame) -> DataFrame:
    """Distinct applications and flat rows per UTC submission day and decision status."""
    from lendspark.functions.times import utc_date
    return (flat.withColumn("submitted_date", utc_date("submitted_at"))
            .groupBy("submitted_date", "decision_status")
            .agg(F.count_distinct("application_id").alias("applications_count"),
                 F.count(F.lit(1)).alias("flat_rows")))
