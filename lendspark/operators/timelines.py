"""Joins on time: what held at a moment, what happened in the hours after it, and how much stood open each day.

Nothing here pairs every row with every other. Questions and events of one key
are merged in time order within short spans, and what earlier spans leave behind is
carried over once per span, so even a key with most of the rows is spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.numeric import rate
from lendspark.functions.times import strict_local_time, utc_date

DAY = 86_400


def as_of(asks: DataFrame, steps: DataFrame, key: str, values: list[str], span: int, totals: bool = False) -> DataFrame:
    """`asks` with `values` as `steps` of the same key have them at or before `at`: the last ones, or with `totals` their sums.

    Both tables have `key` and a whole number `at`. `steps` has one row per key and
    `at` unless sums are asked for. One task handles the rows of a key whose `at` lies in the
    same `span`, so this should hold no more rows than a task can sort. Without
    any earlier step the last values are NULL and the sums 0. NULL keys
    are a key of their own.
    """
    held = values if totals else ["held"]
    step = [F.col(v) for v in values] if totals else [F.struct(*values).alias("held")]
    kept = [F.col(c) for c in asks.columns if c not in values]
    rows = (steps.select(key, "at", *step, F.lit(0).alias("asked"))
            .unionByName(asks.select(*kept, F.lit(1).alias("asked")), allowMissingColumns=True)
            .withColumn("span", F.floor(F.col("at") / span)))
    merged = (lambda v: F.sum(v)) if totals else (lambda v: F.last(v, ignorenulls=True))
    latest = lambda v: F.max_by(v, F.when(F.col(v).isNotNull(), F.col("at")))
    inside = Window.partitionBy(key, "span").orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (rows.groupBy(key, "span").agg(*[(F.sum(v) if totals else latest(v)).alias(v) for v in held])
             .select(F.col(key).alias("_key"), F.col("span").alias("_span"), *[merged(v).over(earlier).alias(f"_{v}") for v in held]))
    found = (rows.select("*", *[merged(v).over(inside).alias(f"_in_{v}") for v in held]).where("asked = 1")
             .join(spans, F.col(key).eqNullSafe(F.col("_key")) & (F.col("span") == F.col("_span"))))
    if totals:
        result = [(F.coalesce(f"_in_{v}", F.lit(0)) + F.coalesce(f"_{v}", F.lit(0))).alias(v) for v in values]
    else:
        result = [F.coalesce("_in_held", "_held")[v].alias(v) for v in values]
    return found.select(*kept, *result)


def with_region_approval_rate(calls: DataFrame, clean: DataFrame) -> DataFrame:
    """Each call with its region's approval rate on the last day before it that had applications there.

    Calls ask once per region and day, so the merge runs over days, not calls.
    rate_date and approval_rate are NULL for calls without a valid time, a region or such a day.
    """
    days = clean.where("region_code is not null and event_date is not null").groupBy("region_code", "event_date").agg(
        rate(F.sum("is_approved"), F.count(F.lit(1))).alias("approval_rate"))
    steps = days.select("region_code", F.unix_date("event_date").cast("bigint").alias("at"),
                        F.col("event_date").alias("rate_date"), "approval_rate")
    before = (F.unix_date(utc_date(strict_local_time("call_time"))) - 1).cast("bigint")
    asked = calls.select("call_id", "call_time", "region_code", before.alias("at"))
    asks = asked.where("region_code is not null and at is not null").select("region_code", "at").distinct()
    rates = as_of(asks, steps, "region_code", ["rate_date", "approval_rate"], span=100_000)
    return asked.join(rates, ["region_code", "at"], "left").select(
        "call_id", "call_time", "region_code", "rate_date", "approval_rate")


def applications_after_calls(calls: DataFrame, clean: DataFrame, hours: int = 24) -> DataFrame:
    """Each call with the applications and approvals that its region received in the `hours` after it.

    The difference of two running totals gives the count, so its cost does not
    depend on how many applications follow a call. An application in the second of the call does not count, one
    exactly `hours` later does. Calls without a valid time or region have NULL counts.
    """
    names = [f"applications_{hours}h", f"approved_{hours}h"]
    steps = (clean.where("region_code is not null and event_timestamp is not null")
             .groupBy("region_code", F.unix_seconds("event_timestamp").alias("at"))
             .agg(F.count(F.lit(1)).alias(names[0]), F.sum("is_approved").alias(names[1])))
    asked = calls.select("call_id", "call_time", "region_code", "campaign_type", "call_status",
                         F.unix_seconds(strict_local_time("call_time")).alias("called"))
    moments = asked.where("region_code is not null and called is not null").select("region_code", "called").distinct()
    asks = moments.select("*", F.explode(F.array("called", F.col("called") + hours * 3600)).alias("at"))
    totals = as_of(asks, steps, "region_code", names, span=3600, totals=True)
    counts = totals.groupBy("region_code", "called").agg(*[(F.max(n) - F.min(n)).alias(n) for n in names])
    return asked.join(counts, ["region_code", "called"], "left").select(
        "call_id", "call_time", "region_code", "campaign_type", "call_status", *names)


def backlog_by_day(periods: DataFrame) -> DataFrame:
    """Applications in each decision status at the end of each day on which a period of `decision_history` begins.

    A period adds one on its first day and takes it away on the day it ends. These
    steps are summed per status and day before any window sees them. A period that
    ends at midnight still counts for the day before.
    """
    change = F.inline(F.array(
        F.struct(utc_date("valid_from").alias("day"), F.lit(1).alias("step")),
        F.struct(utc_date("valid_to").alias("day"), F.lit(-1).alias("step"))))
    steps = (periods.select("decision_status", change).where("day is not null")
             .groupBy("decision_status", "day").agg(F.sum("step").alias("step"), F.max("step").alias("most")))
    days = steps.where("most = 1").select(F.col("day").alias("event_date")).distinct()
    by_day = Window.partitionBy("decision_status").orderBy("day")
    levels = steps.select("decision_status", "day", F.sum("step").over(by_day).alias("applications_count"),
                          F.lead("day").over(by_day).alias("until")).where("applications_count > 0")
    last = days.agg(F.max("event_date")).scalar()
    until = F.coalesce(F.date_sub("until", 1), F.greatest(last, F.col("day")))
    return (levels.select("decision_status", "applications_count", F.explode(F.sequence("day", until)).alias("event_date"))
            .join(days, "event_date", "left_semi").select("event_date", "decision_status", "applications_count"))


# Rows that one task of `loan_stacking` handles at about most; Spark would size tasks by compressed bytes, which say little about memory.
TASK_ROWS = 250_000


def loan_stacking(clean: DataFrame, days: int = 7) -> DataFrame:
    """Each application with the number and amount of the others that its customer filed in the `days` before.

    Rows with the same customer and application id are one application, filed at their
    earliest time. Those filed in the same second do not count for each other. Amounts are
    added as decimals, to the millionth, so the difference of two totals is exact.

    Time is cut into periods of `days`. What counts lies in an application's own period before it, or in the
    period before that from the same point on. So each application is placed in both, and a
    running total there answers it; a task sees one period of a customer, never all of them.
    """
    length = days * DAY
    parts = max(clean.sparkSession.sparkContext.defaultParallelism, 2 * clean.count() // TASK_ROWS)
    application = ["customer_id", "application_id"]
    named = clean.where("application_id is not null and customer_id is not null and event_timestamp is not null")
    first = F.min(F.struct("event_timestamp", (-F.col("requested_amount")).alias("below"))).alias("first")
    filed = (named.select(*application, "event_timestamp", "requested_amount").repartition(parts, *application)
             .groupBy(*application).agg(first)
             .select(*application, F.col("first.event_timestamp").alias("applied_at"),
                     (0.0 - F.col("first.below")).alias("requested_amount")))
    at = F.unix_seconds("applied_at")
    places = F.inline(F.array(F.struct(at.alias("at"), F.lit(True).alias("own")),
                              F.struct((at - length).alias("at"), F.lit(False).alias("own"))))
    placed = filed.select("*", places).withColumn("period", F.floor(F.col("at") / length)).repartition(
        parts, "customer_id", "period")
    by_time = Window.partitionBy("customer_id", "period").orderBy("at")
    earlier = by_time.rangeBetween(Window.unboundedPreceding, -1)
    whole = by_time.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    totals = {f"prior_applications_{days}d": F.sum(F.when(F.col("own"), 1).otherwise(0)),
              f"prior_amount_{days}d": F.sum(F.when(F.col("own"), F.col("requested_amount").try_cast("decimal(28,6)")))}
    found = placed.select(*filed.columns, "own", *[
        c for name, total in totals.items() for c in (F.coalesce(total.over(earlier), F.lit(0)).alias(f"{name}_before"),
                                                      F.coalesce(total.over(whole), F.lit(0)).alias(f"{name}_all"))])
    answers = [F.when(F.col("own"), F.col(f"{name}_before")).otherwise(F.col(f"{name}_all") - F.col(f"{name}_before")).alias(name)
               for name in totals]
    count, amount = totals
    return found.select(*filed.columns, *answers).repartition(parts, *application).groupBy(*filed.columns).agg(
        F.sum(count).alias(count), F.sum(amount).cast("double").alias(amount))


HOUR = 3600


def hourly_activity(clean: DataFrame) -> DataFrame:
    """First and last time, rows and requested amount per customer and hour of the clock."""
    return (clean.where("customer_id is not null and event_timestamp is not null")
            .groupBy("customer_id", F.floor(F.unix_seconds("event_timestamp") / HOUR).alias("hour"))
            .agg(F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"),
                 F.count(F.lit(1)).alias("applications_count"), F.sum("requested_amount").alias("requested_amount_total")))


def sessions(activity: DataFrame) -> DataFrame:
    """Customer sessions, which end with a pause of more than one hour, from any number of `hourly_activity` tables together.

    Rows of one clock hour are never further apart than the pause, so they always share a session. Only
    one row per customer and hour is therefore left to put in order, however busy the customer.
    """
    totals = [F.sum(c).alias(c) for c in ("applications_count", "requested_amount_total")]
    span = [F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end")]
    by_time = Window.partitionBy("customer_id").orderBy("hour")
    pause = F.unix_seconds("session_start") - F.unix_seconds(F.lag("session_end").over(by_time))
    return (activity.groupBy("customer_id", "hour").agg(*span, *totals)
            .withColumn("begins", F.when(pause > HOUR, 1).otherwise(0))
            .withColumn("session", F.sum("begins").over(by_time))
            .groupBy("customer_id", "session").agg(*span, *totals).drop("session"))
