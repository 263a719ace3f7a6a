"""Approximate reports against brute-force answers, sampling bounds and model quality, at sf0.01."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lendspark.operators import approx
from lendspark.plans import applications as reports
from lendspark.plans import events as event_reports
from lendspark.plans._inputs import cleaned, message_rows, table
from tests.conftest import sf_dir

TABLES = sf_dir("sf0.01")


def check_distinct(approx_rows, exact_rows):
    assert set(approx_rows) == set(exact_rows)
    for key, exact in exact_rows.items():
        est = approx_rows[key]
        if exact < 100:
            assert est == exact, (key, est, exact)
        else:
            assert abs(est - exact) <= 0.1 * exact, (key, est, exact)


def test_approx_distinct_applications_by_day(spark):
    got = {r.event_date: r.approx_applications
           for r in reports.approx_distinct_applications_by_day(spark, TABLES).collect()}
    exact = {r.event_date: r.applications_count for r in reports.applications_by_day(spark, TABLES).collect()}
    check_distinct(got, exact)


def test_approx_distinct_customers_large_groups(spark):
    got = {r.region_code: r.approx_customers
           for r in reports.approx_distinct_customers_by_region(spark, TABLES).collect()}
    exact = {r.region_code: r.n for r in table(spark, TABLES, "applications").groupBy("region_code")
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    check_distinct(got, exact)
    big = spark.range(300000).select((F.col("id") % 2).alias("g"), F.col("id").cast("string").alias("v"))
    est = {r.g: r.n for r in approx.approx_distinct(big, "g", "v", "n").collect()}
    assert all(abs(est[g] - 150000) <= 15000 for g in (0, 1))


def rank_ok(values, p, got):
    """`got` is a value whose rank lies within 1% of n of ceil(p * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    tol = 0.01 * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return ranks and any(abs(r - target) <= tol + 1e-9 for r in ranks)


def test_processing_time_quantiles(spark):
    rows = table(spark, TABLES, "applications").where(
        F.col("processing_time_sec").isNotNull() & ~F.isnan("processing_time_sec"))
    values = {}
    for r in rows.select("channel", "processing_time_sec").collect():
        values.setdefault(r.channel, []).append(r.processing_time_sec)
    got = reports.approx_processing_time_quantiles(spark, TABLES).collect()
    assert {r.channel for r in got} == set(values)
    for r in got:
        assert r.rows_count == len(values[r.channel])
        for p, v in ((0.5, r.p50_sec), (0.9, r.p90_sec), (0.99, r.p99_sec)):
            assert rank_ok(values[r.channel], p, v), (r.channel, p, v)


def test_loan_amount_quantiles(spark):
    values = {}
    for r in message_rows(spark, TABLES).where("loan_amount is not null").select(
            "scoring_risk_level", "loan_amount").collect():
        values.setdefault(r.scoring_risk_level, []).append(r.loan_amount)
    got = event_reports.approx_loan_amount_quantiles_by_risk(spark, TABLES).collect()
    assert {r.scoring_risk_level for r in got} == set(values)
    for r in got:
        for p, v in ((0.25, r.q25_amount), (0.5, r.q50_amount), (0.75, r.q75_amount)):
            assert rank_ok(values[r.scoring_risk_level], p, v)


def test_stratified_sample_bounds_and_repeatability(spark):
    raw = table(spark, TABLES, "applications")
    sample = reports.stratified_sample_by_status(spark, TABLES, seed=11)
    again = reports.stratified_sample_by_status(spark, TABLES, seed=11)
    assert sorted(map(tuple, sample.collect()), key=str) == sorted(map(tuple, again.collect()), key=str)
    assert sample.exceptAll(raw).count() == 0
    sizes = {r.decision_status: r.n for r in raw.groupBy("decision_status").agg(F.count("*").alias("n")).collect()}
    kept = {r.decision_status: r.n for r in sample.groupBy("decision_status").agg(F.count("*").alias("n")).collect()}
    fractions = {"approved": 0.01, "rejected": 0.05, "manual_review": 0.05}
    for status, n in sizes.items():
        f = fractions.get(status, 0.10)
        bound = 4 * math.sqrt(n * f * (1 - f)) + 1
        assert abs(kept.get(status, 0) - f * n) <= bound, status


def test_classifier_auc(spark):
    scored = reports.approval_classifier(spark, TABLES)
    assert scored.columns == ["application_id", "label", "approval_probability"]
    test_rows = cleaned(spark, TABLES).where(
        F.col("decision_status").isin("approved", "rejected", "manual_review")
        & (F.col("event_date") >= F.lit("2026-07-01")))
    assert scored.count() == test_rows.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="approval_probability", labelCol="label",
                                        metricName="areaUnderROC").evaluate(
        scored.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.70
    assert scored.where("approval_probability < 0 or approval_probability > 1").count() == 0


def test_segments_cover_every_customer(spark):
    seg = reports.customer_segments_kmeans(spark, TABLES)
    customers = cleaned(spark, TABLES).where("customer_id is not null").select("customer_id").distinct().count()
    assert seg.count() == customers
    assert seg.select("segment").distinct().count() > 1
