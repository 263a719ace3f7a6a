import datetime as dt

from pyspark.sql import functions as F

from lendspark.operators import applications as ops
from lendspark.operators import charts, marts
from lendspark.operators.quality import column_profile, key_violations_with_versions
from lendspark.schemas import APPLICATION_COLUMNS, CLEAN_COLUMNS
from tests.rows import applications


def test_clean_keeps_rows_and_fills_measures(spark):
    raw = applications(spark, {}, {"requested_amount": None, "approved_amount": None, "processing_time_sec": None},
                       {"processing_time_sec": float("nan")})
    clean = ops.clean_applications(raw)
    assert clean.columns == CLEAN_COLUMNS
    rows = clean.collect()
    assert len(rows) == 3
    assert rows[1]["requested_amount"] == 0.0 and rows[1]["approved_amount"] == 0.0
    assert rows[1]["processing_time_sec"] == 0.0
    assert rows[2]["processing_time_sec"] != rows[2]["processing_time_sec"]  # NaN stays NaN


def test_strict_time_parse(spark):
    texts = ["2026-05-01 07:05:09", "junk", "2026-02-30 00:00:00", "2026-5-1 7:05:09", "2026-05-01T07:05:09",
             " 2026-05-01 07:05:09", "2026-05-01 07:05", "01.05.2026 07:05", "2026-05-01 24:00:00", None, ""]
    raw = applications(spark, *[{"event_time": t} for t in texts])
    rows = ops.clean_applications(raw).collect()
    assert rows[0]["event_timestamp"] == dt.datetime(2026, 5, 1, 7, 5, 9)
    assert rows[0]["event_date"] == dt.date(2026, 5, 1)
    assert rows[0]["event_month"] == "2026-05"
    for r in rows[1:]:
        assert r["event_timestamp"] is None and r["event_date"] is None and r["event_month"] is None


def test_time_parse_ignores_session_zone(spark):
    raw = applications(spark, {"event_time": "2026-03-29 02:30:00"})
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        row = ops.clean_applications(raw).select(F.unix_seconds("event_timestamp").alias("s"), "event_date").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["s"] == int(dt.datetime(2026, 3, 29, 2, 30, tzinfo=dt.timezone.utc).timestamp())
    assert row["event_date"] == dt.date(2026, 3, 29)


def test_flags_are_exact_and_unknown_counts(spark):
    raw = applications(spark, {"decision_status": "approved"}, {"decision_status": "Approved"},
                       {"decision_status": None}, {"decision_status": " rejected"}, {"decision_status": "manual_review"})
    clean = ops.clean_applications(raw)
    flags = [(r.is_approved, r.is_rejected, r.is_manual_review) for r in clean.collect()]
    assert flags == [(1, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 0), (0, 0, 1)]
    mart = marts.agg_by_channel(clean).first()
    assert mart["applications_count"] == 5 and mart["approved_count"] == 1
    assert mart["approval_rate"] == 0.2


def test_means_fill_amounts_but_skip_null_scores(spark):
    raw = applications(spark, {"requested_amount": 100.0, "credit_score": 700},
                       {"requested_amount": None, "credit_score": None})
    row = marts.agg_by_region_product(ops.clean_applications(raw)).first()
    assert row["avg_requested_amount"] == 50.0
    assert row["avg_credit_score"] == 700.0


def test_rounding_is_half_up_and_order_free(spark):
    # 201 / 200 = 1.005 exactly: half up gives 1.01; 1 / 32 = 0.03125 gives 0.0313.
    rows = [{"application_id": f"a{i}", "credit_score": 2 if i == 0 else 1} for i in range(200)]
    row = marts.agg_by_region_product(ops.clean_applications(applications(spark, *rows))).first()
    assert row["avg_credit_score"] == 1.01
    rows = [{"application_id": f"a{i}", "decision_status": "approved" if i == 0 else "rejected"} for i in range(32)]
    row = marts.agg_by_region_product(ops.clean_applications(applications(spark, *rows))).first()
    assert row["approval_rate"] == 0.0313
    # A mean whose exact value ends in 5 at the third decimal rounds up however rows are split.
    times = [580.6, 580.7, 580.7, 580.7]  # mean 580.675
    raw = applications(spark, *[{"application_id": f"t{i}", "processing_time_sec": t} for i, t in enumerate(times)])
    for parts in (1, 3):
        row = marts.agg_by_day(ops.clean_applications(raw.repartition(parts))).first()
        assert row["avg_processing_time_sec"] == 580.68


def test_repeated_rows_count_twice_in_marts_once_in_charts(spark):
    raw = applications(spark, {}, {})
    clean = ops.clean_applications(raw)
    assert marts.agg_by_day(clean).first()["applications_count"] == 2
    assert charts.applications_by_status(clean).first()["applications_count"] == 1


def test_daily_mart_sorts_null_first_and_counts_sum(spark):
    raw = applications(spark, {"event_time": "2026-05-02 00:00:00"}, {"event_time": "bad"},
                       {"event_time": "2026-05-01 00:00:00"})
    rows = marts.agg_by_day(ops.clean_applications(raw)).collect()
    assert [r.event_date for r in rows] == [None, dt.date(2026, 5, 1), dt.date(2026, 5, 2)]
    assert sum(r.applications_count for r in rows) == 3


def test_risk_band_boundaries(spark):
    raw = applications(spark, *[{"credit_score": s} for s in (619, 620, 719, 720, None)])
    assert [r.risk_band for r in ops.with_risk_band(raw).collect()] == ["high", "medium", "medium", "low", None]


def test_mismatches_are_exact_text(spark):
    raw = applications(spark, {"credit_score": 500, "risk_level": "high"}, {"credit_score": 500, "risk_level": "High"},
                       {"credit_score": None, "risk_level": "low"}, {"credit_score": 800, "risk_level": "low "})
    got = [(r.risk_level, r.expected_risk_level) for r in ops.risk_level_mismatches(raw).collect()]
    assert got == [("High", "high"), ("low ", "low")]


def test_quarantine_reasons_and_partition_law(spark):
    raw = applications(spark, {"application_id": None, "event_time": "bad"}, {"event_time": "bad"},
                       {"decision_status": "cancelled"}, {"decision_status": None}, {})
    usable, quarantined = ops.split_quarantine(raw)
    assert [r.reason for r in quarantined.collect()] == ["missing_id", "bad_time", "bad_status", "bad_status"]
    assert usable.count() == 1
    assert usable.unionByName(quarantined.drop("reason")).exceptAll(raw).count() == 0


def test_key_violations_tell_duplicates_from_versions(spark):
    raw = applications(spark, {"application_id": "a"}, {"application_id": "a"},
                       {"application_id": "b"}, {"application_id": "b", "decision_status": "rejected"},
                       {"application_id": "c"}, {"application_id": None}, {"application_id": None})
    got = {r.application_id: (r.rows_count, r.distinct_rows)
           for r in key_violations_with_versions(raw, "application_id", APPLICATION_COLUMNS).collect()}
    assert got == {"a": (2, 1), "b": (2, 2), None: (2, 1)}


def test_column_profile(spark):
    raw = applications(spark, {"region_code": " "}, {"region_code": None}, {"region_code": "DE-BE"},
                       {"region_code": "de-be", "requested_amount": -0.0})
    prof = {r.column_name: r for r in column_profile(raw).collect()}
    assert list(prof) == APPLICATION_COLUMNS
    region = prof["region_code"]
    assert (region.rows_count, region.null_count, region.blank_count, region.distinct_count) == (4, 1, 1, 3)
    assert prof["requested_amount"].distinct_count == 2
    assert prof["requested_amount"].blank_count == 0


def test_decision_profile_normalizes_unicode_space(spark):
    raw = applications(spark, {"decision_status": " manual_review"}, {"decision_status": "Approved "},
                       {"decision_status": None})
    got = {r.decision_status: (r.rows_count, r.recognized, r.normalized)
           for r in ops.decision_status_profile(raw).collect()}
    assert got == {" manual_review": (1, False, "manual_review"), "Approved ": (1, False, "approved"),
                   None: (1, False, None)}


def test_rolling_window_uses_calendar_days(spark):
    dates = ["2026-05-01", "2026-05-07", "2026-05-08", "2026-05-20"]
    raw = applications(spark, *[{"application_id": d, "event_time": f"{d} 00:00:00",
                                 "decision_status": "approved" if d == "2026-05-01" else "rejected"} for d in dates])
    rows = marts.rolling_approval_rate(ops.clean_applications(raw)).collect()
    assert [(r.applications_7d, r.approved_7d) for r in rows] == [(1, 1), (2, 1), (2, 0), (1, 0)]
    assert rows[1]["rolling_approval_rate"] == 0.5


def test_exact_sums_of_negative_and_fractional_values(spark):
    from lendspark.functions.numeric import exact_avg, exact_sum
    df = spark.createDataFrame([(-1.25,), (0.005,), (2.0,), (None,), (1e9 + 0.1,)], "x double")
    row = df.agg(exact_sum("x").alias("s"), exact_avg("x").alias("a"), exact_sum("x", 4, 3600).alias("h")).first()
    assert row.s == 1000000000.86  # 1e9 + 0.855 rounds half up
    assert row.a == 250000000.21  # 1000000000.855 / 4 = 250000000.21375
    assert row.h == 277777.7780
    nan = spark.createDataFrame([(1.0,), (float("nan"),)], "x double").agg(exact_avg("x").alias("a")).first()
    assert nan.a != nan.a


def test_quarantine_job_writes_both_tables_in_one_pass(spark, tmp_path):
    from lendspark.plans.jobs import run_quarantine
    raw = applications(spark, {"application_id": None}, {"event_time": "bad"}, {}, {})
    usable_path, quarantine_path = run_quarantine(raw, str(tmp_path / "q"))
    assert spark.read.parquet(usable_path).select(*APPLICATION_COLUMNS).exceptAll(raw).count() == 0
    assert spark.read.parquet(usable_path).count() == 2
    assert sorted(r.reason for r in spark.read.parquet(quarantine_path).collect()) == ["bad_time", "missing_id"]
