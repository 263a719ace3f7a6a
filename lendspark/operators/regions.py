"""Cross-source activity by region code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def region_activity_summary(applications: DataFrame, flat_events: DataFrame, calls: DataFrame) -> DataFrame:
    """Application rows, distinct event applications and call rows per region code.

    The three sources share only the region code, so they are stacked into one
    narrow (region, source columns) relation and grouped once, instead of
    joined; NULL codes from all sources fall into one group.
    """
    apps = applications.select("region_code", F.lit(1).alias("a"),
                               F.lit(None).cast("string").alias("event_app"), F.lit(0).alias("c"))
    events = flat_events.select("region_code", F.lit(0).alias("a"),
                                F.col("application_id").alias("event_app"), F.lit(0).alias("c"))
    call_rows = calls.select("region_code", F.lit(0).alias("a"),
                             F.lit(None).cast("string").alias("event_app"), F.lit(1).alias("c"))
    stacked = apps.unionByName(events).unionByName(call_rows)
    return stacked.groupBy("region_code").agg(
        F.sum("a").cast("bigint").alias("applications_count"),
        F.count_distinct("event_app").alias("event_applications"),
        F.sum("c").cast("bigint").alias("calls_count"))
