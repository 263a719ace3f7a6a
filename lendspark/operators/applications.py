"""Cleaning and row-level checks of loan applications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendspark.functions.numeric import rate
from lendspark.functions.status import RECOGNIZED_DECISIONS, decision_flags, risk_band
from lendspark.functions.times import strict_local_time, utc_date
from lendspark.schemas import APPLICATION_COLUMNS

# Measures that count as zero when missing (NaN is kept as NaN).
ZERO_FILLED_MEASURES = ("requested_amount", "approved_amount", "processing_time_sec")


def clean_applications(raw: DataFrame) -> DataFrame:
    """Add parsed time, day, month and 0/1 decision flags; fill missing measures with 0.0.

    Narrow projections only: no row is dropped, trimmed or deduplicated, so it
    runs inside the scan's stage with no shuffle. The time is parsed once in
    its own projection (the optimizer keeps a non-trivial expression that is
    used several times in one place), and day and month derive from it.
    """
    with_time = raw.select(*APPLICATION_COLUMNS, strict_local_time("event_time").alias("event_timestamp"))
    ts = F.col("event_timestamp")
    filled = {m: F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in ZERO_FILLED_MEASURES}
    flags = decision_flags("decision_status")
    return with_time.select(
        *[filled.get(c, F.col(c)) for c in APPLICATION_COLUMNS],
        ts,
        utc_date(ts).alias("event_date"),
        F.when(ts.isNotNull(), F.substring("event_time", 1, 7)).alias("event_month"),
        *[flags[name].alias(name) for name in ("is_approved", "is_rejected", "is_manual_review")],
    )


def with_risk_band(raw: DataFrame) -> DataFrame:
    """application_id, credit_score and the band derived from the score alone."""
    return raw.select("application_id", "credit_score", risk_band("credit_score").alias("risk_band"))


def risk_level_mismatches(raw: DataFrame) -> DataFrame:
    """Rows whose stored risk_level differs, as exact text, from the band of their score."""
    expected = risk_band("credit_score")
    return (raw.where(F.col("credit_score").isNotNull() & F.col("risk_level").isNotNull())
            .select("application_id", "credit_score", "risk_level",
                    expected.alias("expected_risk_level"))
            .where(F.col("risk_level") != F.col("expected_risk_level")))


def quarantine_reason() -> Column:
    """First failing rule of an application row, or NULL when the row is usable."""
    return (F.when(F.col("application_id").isNull(), "missing_id")
            .when(strict_local_time("event_time").isNull(), "bad_time")
            .when(~F.coalesce(F.col("decision_status").isin(RECOGNIZED_DECISIONS), F.lit(False)),
                  "bad_status"))


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged, quarantined rows with a reason); together they are the input."""
    tagged = raw.select(*APPLICATION_COLUMNS, quarantine_reason().alias("reason"))
    usable = tagged.where(F.col("reason").isNull()).select(*APPLICATION_COLUMNS)
    quarantined = tagged.where(F.col("reason").isNotNull())
    return usable, quarantined


def decision_status_profile(raw: DataFrame) -> DataFrame:
    """Raw decision spellings with their row counts, whether marts recognize them and a normal form."""
    status = F.col("decision_status")
    # Leading and trailing Unicode white space, no-break space included.
    trimmed = F.regexp_replace(status, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$", "")
    return (raw.groupBy("decision_status").agg(F.count(F.lit(1)).alias("rows_count"))
            .select("decision_status", "rows_count",
                    F.coalesce(status.isin(RECOGNIZED_DECISIONS), F.lit(False)).alias("recognized"),
                    F.lower(trimmed).alias("normalized")))


def score_from(points: int) -> Column:
    """Lower end of the credit score's band of so many points."""
    score = F.col("credit_score").cast("bigint")
    return (score - F.pmod(score, F.lit(points))).alias("score_from")


def approval_by_score_band(clean: DataFrame, points: int = 50) -> DataFrame:
    """Applications, approvals and approval rate per product and band of so many credit-score points."""
    return (clean.groupBy(score_from(points), "product_type")
            .agg(F.count(F.lit(1)).alias("applications_count"), F.sum("is_approved").alias("approved_count"))
            .withColumn("approval_rate", rate(F.col("approved_count"), F.col("applications_count"))))


def credit_score_drift(clean: DataFrame, reference_month: str, points: int = 50) -> DataFrame:
    """Population stability index of the credit scores of each month against the reference month.

    One is added to the rows of every band, so that no share is 0. The bands of all months are
    put into one list, which holds a number per band that any score falls into.
    """
    counts = (clean.where("event_month is not null and credit_score is not null")
              .groupBy("event_month", score_from(points)).agg(F.count(F.lit(1)).alias("n")))
    bands = counts.agg(F.collect_set("score_from")).scalar()
    months = counts.groupBy("event_month").agg(F.sum("n").alias("applications_count"))
    share = (F.coalesce("n", F.lit(0)) + 1) / (F.col("applications_count") + F.col("bands"))
    shares = (months.select("*", F.size(bands).alias("bands"), F.explode(bands).alias("score_from"))
              .join(counts, ["event_month", "score_from"], "left").withColumn("share", share))
    reference = shares.where(F.col("event_month") == reference_month).select("score_from", F.col("share").alias("expected"))
    expected = F.coalesce("expected", 1 / F.col("bands"))  # a reference month without rows
    return (shares.join(reference, "score_from", "left").groupBy("event_month")
            .agg(F.first("applications_count").alias("applications_count"),
                 F.sum((F.col("share") - expected) * F.ln(F.col("share") / expected)).alias("stability_index")))


def decision_history(clean: DataFrame) -> DataFrame:
    """Periods in which each application kept one decision status; the current one has no end.

    Of several records at one time the greatest status counts, NULL lowest.
    That step merges repeats before the shuffle, so the window sees an
    application at most once per second.
    """
    records = (clean.where(F.col("application_id").isNotNull() & F.col("event_timestamp").isNotNull())
               .groupBy("application_id", F.col("event_timestamp").alias("valid_from"))
               .agg(F.max("decision_status").alias("decision_status")))
    by_time = Window.partitionBy("application_id").orderBy("valid_from")
    status = F.col("decision_status")
    changed = (F.row_number().over(by_time) == 1) | ~status.eqNullSafe(F.lag(status).over(by_time))
    return (records.withColumn("changed", changed).where("changed")
            .select("application_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"),
                    "decision_status"))


def largest_requests(raw: DataFrame, groups: list[str], count: int = 5) -> DataFrame:
    """The `count` applications with the largest requested amount per group, each with its largest amount there.

    Equal amounts go by application id. Every task keeps only its own first ones
    of a group before the shuffle that ranks them.
    """
    amounts = (raw.where("application_id is not null and requested_amount is not null")
               .groupBy(*groups, "application_id").agg(F.max("requested_amount").alias("requested_amount")))
    order = Window.partitionBy(*groups).orderBy(F.desc("requested_amount"), "application_id")
    return (amounts.withColumn("request_rank", F.row_number().over(order)).where(F.col("request_rank") <= count)
            .select(*groups, "request_rank", "application_id", "requested_amount"))
