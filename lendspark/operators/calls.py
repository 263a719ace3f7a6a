"""Post-load checks and reports over call records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.functions.numeric import rate
from lendspark.functions.times import strict_local_date, strict_local_time
from lendspark.operators.customers import ranked_top

ANSWERED = "answered"
INTERESTED = "interested"


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("rows_count"))


def call_time_range(calls: DataFrame) -> DataFrame:
    """Smallest and largest call_time compared as text, the way the table stores it."""
    return calls.agg(F.min("call_time").alias("min_call_time"), F.max("call_time").alias("max_call_time"))


def calls_by_region(calls: DataFrame) -> DataFrame:
    """Calls per region code (exact text, NULL its own group), largest first."""
    return (calls.groupBy("region_code").agg(F.count(F.lit(1)).alias("calls_count"))
            .orderBy(F.col("calls_count").desc(), F.col("region_code").asc_nulls_first()))


def calls_by_status(calls: DataFrame) -> DataFrame:
    """Calls and unrounded mean duration per call status, largest first."""
    return (calls.groupBy("call_status")
            .agg(F.count(F.lit(1)).alias("calls_count"), F.avg("duration_sec").alias("avg_duration_sec"))
            .orderBy(F.col("calls_count").desc(), F.col("call_status").asc_nulls_first()))


def preview(df: DataFrame, n: int = 10, order_by: list | None = None) -> DataFrame:
    """Any n rows; pass `order_by` to make the choice repeatable."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def _response_rates(calls: DataFrame, *groups: str) -> DataFrame:
    """Calls, answered and interested calls per group, with answer and interest rates to 4 places."""
    answered = F.col("call_status") == ANSWERED
    interested = answered & (F.col("client_response") == INTERESTED)
    agg = calls.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("calls_count"),
        F.count(F.when(answered, 1)).alias("answered_count"),
        F.count(F.when(interested, 1)).alias("interested_count"))
    return agg.select(*groups, "calls_count", "answered_count", "interested_count",
                      rate(F.col("answered_count"), F.col("calls_count")).alias("answer_rate"),
                      rate(F.col("interested_count"), F.col("answered_count")).alias("interest_rate"))


def campaign_response_rates(calls: DataFrame) -> DataFrame:
    """Answer and interest rates per campaign."""
    return _response_rates(calls, "campaign_type")


def call_outcomes_by_hour(calls: DataFrame) -> DataFrame:
    """Answer and interest rates per hour of day and campaign; unparsed times form a NULL hour."""
    hour = F.when(strict_local_time("call_time").isNotNull(), F.substring("call_time", 12, 2).cast("int"))
    return _response_rates(calls.withColumn("call_hour", hour), "call_hour", "campaign_type")


def calls_by_day(calls: DataFrame) -> DataFrame:
    """Calls, talk time and follow-ups per (call date, status); unparsed times form a NULL date."""
    return (calls.withColumn("call_date", strict_local_date("call_time"))
            .groupBy("call_date", "call_status").agg(
                F.count(F.lit(1)).alias("calls_count"),
                F.coalesce(F.sum("duration_sec"), F.lit(0)).cast("bigint").alias("duration_total_sec"),
                F.count(F.when(F.col("follow_up_required") == F.lit(True), 1)).alias("follow_ups")))


def top_clients_by_calls(calls: DataFrame, n: int = 20) -> DataFrame:
    """The n clients called most often (ties by id), with their answered calls."""
    counts = (calls.where(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("calls_count"),
        F.count(F.when(F.col("call_status") == ANSWERED, 1)).alias("answered_count")))
    return ranked_top(counts, [F.col("calls_count").desc(), F.col("client_id").asc()], n, "call_rank")


def follow_up_queue(calls: DataFrame) -> DataFrame:
    """Clients with follow-up calls: how many, and the latest strict call time among them."""
    return (calls.where(F.col("client_id").isNotNull() & (F.col("follow_up_required") == F.lit(True)))
            .groupBy("client_id").agg(
                F.count(F.lit(1)).alias("follow_up_calls"),
                F.max(strict_local_time("call_time")).alias("last_follow_up_time")))


def answered_duration_percentiles(calls: DataFrame) -> DataFrame:
    """Exact median and 90th percentile (linear interpolation) of answered talk time per campaign.

    `percentile` keeps a value -> count map per group, which merges map-side;
    talk times are whole seconds in a bounded range, so the map stays small
    even for a campaign holding most rows.
    """
    answered = calls.where((F.col("call_status") == ANSWERED) & F.col("duration_sec").isNotNull())
    agg = answered.groupBy("campaign_type").agg(
        F.count(F.lit(1)).alias("answered_calls"),
        F.percentile(F.col("duration_sec"), [0.5, 0.9]).alias("_p"))
    return agg.select("campaign_type", "answered_calls",
                      F.col("_p")[0].cast("double").alias("median_duration_sec"),
                      F.col("_p")[1].cast("double").alias("p90_duration_sec"))
