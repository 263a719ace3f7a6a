"""Per-customer application history and rankings.

One pooled customer may hold a large share of rows; every aggregate here is
partial-aggregatable, so that customer costs one partial row per input
partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.numeric import rate


def applications_by_customer(clean: DataFrame) -> DataFrame:
    """Rows, distinct ids, approvals, requested total and first and last time per customer."""
    return (clean.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(
                F.count(F.lit(1)).alias("applications_count"),
                F.count_distinct("application_id").alias("distinct_applications"),
                F.sum("is_approved").cast("bigint").alias("approved_count"),
                F.sum("requested_amount").alias("requested_amount_total"),
                F.min("event_timestamp").alias("first_event_at"),
                F.max("event_timestamp").alias("last_event_at")))


def ranked_top(df: DataFrame, order: list, n: int, rank_name: str) -> DataFrame:
    """First `n` rows by `order`, numbered 1..n.

    `orderBy(...).limit(n)` plans as a per-partition top-n followed by a merge
    of n rows per partition; the numbering window then sees only n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_name), *df.columns)


def top_customers_by_requested_amount(raw: DataFrame, n: int = 100) -> DataFrame:
    """The n customers with the largest total requested amount (ties by id)."""
    totals = (raw.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(
                  F.coalesce(F.sum("requested_amount"), F.lit(0.0)).alias("requested_amount_total"),
                  F.count(F.lit(1)).alias("applications_count")))
    return ranked_top(totals, [F.col("requested_amount_total").desc(), F.col("customer_id").asc()],
                      n, "amount_rank")


def return_cohorts(clean: DataFrame) -> DataFrame:
    """Per month of first application and later month: customers of that cohort who applied again, and their share."""
    months = clean.where("customer_id is not null and event_month is not null").select("customer_id", "event_month").distinct()
    first = F.min("event_month").over(Window.partitionBy("customer_id"))
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", "event_month").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = F.max(F.when(F.col("event_month") == F.col("cohort_month"), F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_size", size).select(
        "cohort_month", "event_month", "cohort_size", "active_customers",
        rate(F.col("active_customers"), F.col("cohort_size")).alias("return_rate"))
