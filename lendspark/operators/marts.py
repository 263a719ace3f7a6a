"""Approval marts over cleaned applications.

Every mart is one `groupBy` with partial (map-side) aggregation, so a hot key
costs one partial row per input partition, not a skewed shuffle. Measures are
declared once, by name, and each mart picks the ones it reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.numeric import exact_parts, exact_sum, exact_value, merged_parts, rate


SUMMED = ["requested_amount", "approved_amount", "credit_score", "processing_time_sec"]


def _counts() -> dict[str, Column]:
    return {
        "applications_count": F.count(F.lit(1)),
        "approved_count": F.sum("is_approved").cast("bigint"),
        "rejected_count": F.sum("is_rejected").cast("bigint"),
        "manual_review_count": F.sum("is_manual_review").cast("bigint"),
    }


def _measures() -> dict[str, Column]:
    return {
        **{name: F.col(name) for name in _counts()},
        "requested_amount_total": exact_value(F.col("requested_amount")),
        "approved_amount_total": exact_value(F.col("approved_amount")),
        **{f"avg_{name}": exact_value(F.col(name), mean=True) for name in SUMMED},
    }


REGION_PRODUCT_MEASURES = [
    "applications_count", "approved_count", "rejected_count", "manual_review_count",
    "requested_amount_total", "approved_amount_total", "avg_requested_amount",
    "avg_approved_amount", "avg_credit_score", "avg_processing_time_sec",
]
PERIOD_MEASURES = [
    "applications_count", "approved_count", "rejected_count", "manual_review_count",
    "requested_amount_total", "approved_amount_total", "avg_credit_score",
    "avg_processing_time_sec",
]
CHANNEL_MEASURES = [
    "applications_count", "approved_count", "rejected_count", "manual_review_count",
    "avg_requested_amount", "avg_approved_amount", "avg_credit_score",
    "avg_processing_time_sec",
]


# The marts that the batch job writes: their group columns and measures.
MARTS = {
    "agg_by_region_product": (["region_code", "product_type", "risk_level"], REGION_PRODUCT_MEASURES),
    "agg_by_day": (["event_date"], PERIOD_MEASURES),
    "agg_by_channel": (["channel", "employee_review_flag"], CHANNEL_MEASURES),
}


def group_totals(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Per group of cleaned rows (NULL is its own group) the unrounded totals behind every measure."""
    return clean.groupBy(*keys).agg(*[total.alias(name) for name, total in _counts().items()],
                                    *[exact_parts(name).alias(name) for name in SUMMED])


def merge_totals(totals: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group from the `group_totals` of separate inputs, as if these had been one."""
    return totals.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _counts()],
                                     *[merged_parts(name).alias(name) for name in SUMMED])


def mart_of_totals(totals: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """The measures and approval_rate per group, rounded from its totals."""
    defs = _measures()
    return totals.select(*keys, *[defs[m].alias(m) for m in measures],
                         rate(F.col("approved_count"), F.col("applications_count")).alias("approval_rate"))


def approval_mart(clean: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Group cleaned rows by `keys` and add approval_rate."""
    return mart_of_totals(group_totals(clean, keys), keys, measures)


def agg_by_region_product(clean: DataFrame) -> DataFrame:
    """Approval mart by region, product and risk level."""
    return approval_mart(clean, *MARTS["agg_by_region_product"])


def agg_by_day(clean: DataFrame) -> DataFrame:
    """Daily mart, ascending by date with the unparsed-time group first."""
    return (approval_mart(clean, *MARTS["agg_by_day"])
            .orderBy(F.col("event_date").asc_nulls_first()))


def agg_by_month(clean: DataFrame) -> DataFrame:
    """Monthly mart, ascending by `yyyy-MM` with the unparsed-time group first."""
    return (approval_mart(clean, ["event_month"], PERIOD_MEASURES)
            .orderBy(F.col("event_month").asc_nulls_first()))


def agg_by_channel(clean: DataFrame) -> DataFrame:
    """Approval mart by channel and employee review flag."""
    return approval_mart(clean, *MARTS["agg_by_channel"])


def rolling_approval_rate(clean: DataFrame, days: int = 7) -> DataFrame:
    """Per dated day d: rows and approvals over days d-(days-1)..d, and their rate.

    The data is first reduced to one row per day (partial aggregation), so the
    calendar-range window runs over a few thousand day rows, not the input.
    """
    daily = (clean.where(F.col("event_date").isNotNull())
             .groupBy("event_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("is_approved").cast("bigint").alias("a")))
    day_no = F.unix_date("event_date").cast("bigint")
    w = Window.orderBy(day_no).rangeBetween(-(days - 1), 0)
    return (daily.select(
        "event_date",
        F.sum("n").over(w).cast("bigint").alias(f"applications_{days}d"),
        F.sum("a").over(w).cast("bigint").alias(f"approved_{days}d"))
        .withColumn("rolling_approval_rate",
                    rate(F.col(f"approved_{days}d"), F.col(f"applications_{days}d")))
        .orderBy("event_date"))


def review_workload_by_day(clean: DataFrame) -> DataFrame:
    """Reviewed rows, their processing hours and manual-review decisions per event date."""
    reviewed = F.col("employee_review_flag") == F.lit(True)
    return clean.groupBy("event_date").agg(
        F.count(F.when(reviewed, 1)).alias("reviewed_count"),
        F.coalesce(exact_sum(F.when(reviewed, F.col("processing_time_sec")), divisor=3600), F.lit(0.0))
        .alias("review_hours"),
        F.sum("is_manual_review").cast("bigint").alias("manual_review_count"),
    )


def approval_cube(clean: DataFrame, columns: list[str]) -> DataFrame:
    """Counts and approval rate for every choice of `columns` to group by, down to one grand total.

    The rows are counted once at the finest grain; only these counts are then
    added up for the other levels. `all_<plural>` tells a subtotal, whose column is NULL,
    from the group of rows without a value.
    """
    counts = clean.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.sum("is_approved").alias("a"))
    flags = [F.grouping(c).cast("boolean").alias(f"all_{c.split('_')[0]}s") for c in columns]
    cube = counts.cube(*columns).agg(*flags, F.sum("n").alias("applications_count"), F.sum("a").alias("approved_count"))
    # Without any row there is no grand total either.
    return cube.where("applications_count is not null").select(
        *columns, *[f"all_{c.split('_')[0]}s" for c in columns], "applications_count", "approved_count",
        rate(F.col("approved_count"), F.col("applications_count")).alias("approval_rate"))
