"""How long loan events take from submission to their arrival in the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.times import utc_date


def arrival_delays(parsed: DataFrame) -> DataFrame:
    """submitted_date and delay in microseconds of every event, by its first arrival.

    Messages with one application id and submission time are copies of one
    event. The minimum merges before the shuffle, so an event that is sent
    again and again costs one row per input partition.
    """
    events = (parsed.where(F.col("application_id").isNotNull() & F.col("submitted_at").isNotNull())
              .groupBy("application_id", "submitted_at").agg(F.min("kafka_timestamp").alias("arrived_at")))
    return events.select(utc_date("submitted_at").alias("submitted_date"),
                         (F.unix_micros("arrived_at") - F.unix_micros("submitted_at")).alias("delay"))


def delay_percentiles(delays: DataFrame, shares: dict[str, float]) -> DataFrame:
    """Events per day and exact percentiles of their delay in seconds, interpolated linearly.

    `shares` maps result columns to shares from 0 to 1. A histogram of whole
    seconds tells in which second each percentile lies; only the delays within
    those seconds are then put in order, so no task sorts a whole day.
    """
    counted = (delays.groupBy("submitted_date", "delay").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("second", F.floor(F.col("delay") / 1_000_000)))
    day = Window.partitionBy("submitted_date")
    seconds = (counted.groupBy("submitted_date", "second").agg(F.sum("n").alias("in_second"))
               .withColumn("events_count", F.sum("in_second").over(day))
               .withColumn("before", F.sum("in_second").over(day.orderBy("second")) - F.col("in_second")))

    def place(share: float):
        return F.lit(share) * (F.col("events_count") - 1)

    places = [at(place(share)).cast("long") for share in shares.values() for at in (F.floor, F.ceil)]
    holding = F.exists(F.array(*places), lambda k: (k >= F.col("before")) & (k < F.col("before") + F.col("in_second")))
    order = Window.partitionBy("submitted_date", "second").orderBy("delay")
    ranked = (counted.join(seconds.where(holding), ["submitted_date", "second"])
              .withColumn("end", F.col("before") + F.sum("n").over(order))
              .withColumn("start", F.col("end") - F.col("n")))

    def delay_at(k):
        return F.max(F.when((k >= F.col("start")) & (k < F.col("end")), F.col("delay"))) / 1_000_000

    ends = [delay_at(at(place(share))).alias(f"{name}_{side}") for name, share in shares.items()
            for side, at in (("low", F.floor), ("high", F.ceil))]
    found = ranked.groupBy("submitted_date", "events_count").agg(*ends)
    return found.select("submitted_date", "events_count", *[
        (F.col(f"{name}_low") + (place(share) - F.floor(place(share))) * (F.col(f"{name}_high") - F.col(f"{name}_low")))
        .alias(name) for name, share in shares.items()])
