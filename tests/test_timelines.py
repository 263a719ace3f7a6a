"""Joins on time, subtotals and counted comparisons against plain Python, on small invented rows."""

import datetime as dt
import random
from collections import Counter

from pyspark.sql import functions as F

from lendspark.operators.applications import clean_applications, decision_history, largest_requests
from lendspark.operators.marts import approval_cube
from lendspark.operators.quality import copy_differences
from lendspark.operators import timelines
from lendspark.operators.timelines import applications_after_calls, as_of, backlog_by_day, loan_stacking, with_region_approval_rate
from lendspark.streaming.sessions import read_sessions, sessions_to_table
from lendspark.schemas import APPLICATION_SCHEMA
from tests import rows


def test_as_of_carries_values_and_sums_over_spans(spark):
    rng = random.Random(1)
    steps = sorted({(rng.choice(["hot", "hot", "hot", "b", None]), rng.randint(-50, 300)) for _ in range(120)}, key=str)
    steps = [(k, at, rng.choice([None, 1, 2, 5]), i) for i, (k, at) in enumerate(steps)]
    asks = [(rng.choice(["hot", "hot", "b", "c", None]), rng.randint(-60, 400), i) for i in range(300)]
    s = spark.createDataFrame(steps, "key string, at long, x int, i int")
    a = spark.createDataFrame(asks, "key string, at long, id int")
    last = {r.id: (r.x, r.i) for r in as_of(a, s, "key", ["x", "i"], span=7).collect()}
    sums = {r.id: (r.x, r.i) for r in as_of(a, s, "key", ["x", "i"], span=7, totals=True).collect()}
    assert len(last) == len(sums) == len(asks)
    for key, at, i in asks:
        before = [(t, x, n) for k, t, x, n in steps if k == key and t <= at]
        assert last[i] == (max(before, key=lambda b: b[0])[1:] if before else (None, None))
        assert sums[i] == (sum(x or 0 for _, x, _ in before), sum(n for *_, n in before))


def test_a_hot_key_is_spread_over_tasks(spark):
    steps = spark.range(20_000).select(F.lit("hot").alias("key"), F.col("id").alias("at"), F.lit(1).alias("x"))
    asks = steps.select("key", "at")
    found = as_of(asks, steps, "key", ["x"], span=500, totals=True)
    assert found.where("x != at + 1").isEmpty()
    spans = asks.select("key", F.floor(F.col("at") / 500).alias("span")).repartition(8, "key", "span")
    assert spans.select(F.spark_partition_id()).distinct().count() > 3


def test_calls_see_only_earlier_days_and_the_next_24_hours(spark):
    clean = clean_applications(rows.applications(
        spark, dict(event_time="2026-05-01 10:00:00"), dict(event_time="2026-05-01 11:00:00", decision_status="rejected"),
        dict(event_time="2026-05-04 09:00:00"), dict(event_time="2026-05-05 09:00:00"), dict(event_time="2026-05-05 09:00:01"),
        dict(event_time="soon"), dict(region_code=None), dict(region_code="de-be", event_time="2026-05-04 10:00:00")))
    calls = rows.calls(
        spark, dict(call_id="same day", call_time="2026-05-01 12:00:00"), dict(call_id="edges", call_time="2026-05-04 09:00:00"),
        dict(call_id="edges", call_time="2026-05-04 09:00:00"), dict(call_id="later", call_time="2026-07-01 00:00:00"),
        dict(call_id="no time", call_time=None), dict(call_id="no region", region_code=None), dict(call_id="other", region_code="XX"))
    got = sorted((r.call_id, r.rate_date, r.approval_rate) for r in with_region_approval_rate(calls, clean).collect())
    first, last = dt.date(2026, 5, 1), dt.date(2026, 5, 5)
    assert got == [("edges", first, 0.5), ("edges", first, 0.5), ("later", last, 1.0), ("no region", None, None),
                   ("no time", None, None), ("other", None, None), ("same day", None, None)]
    got = sorted((r.call_id, r.applications_24h, r.approved_24h) for r in applications_after_calls(calls, clean).collect())
    assert got == [("edges", 1, 1), ("edges", 1, 1), ("later", 0, 0), ("no region", None, None), ("no time", None, None),
                   ("other", 0, 0), ("same day", 0, 0)]


def test_backlog_counts_a_period_that_ends_at_midnight(spark):
    raw = rows.applications(
        spark, dict(event_time="2026-05-01 10:00:00", decision_status="manual_review"), dict(event_time="2026-05-03 00:00:00"),
        dict(application_id="b", event_time="2026-05-02 10:00:00", decision_status="manual_review"),
        dict(application_id="b", event_time="2026-05-02 12:00:00", decision_status=None),
        dict(application_id="c", event_time="2026-05-07 12:00:00", decision_status="manual_review"))
    got = {(r.event_date.day, r.decision_status): r.applications_count
           for r in backlog_by_day(decision_history(clean_applications(raw))).collect()}
    assert got == {(1, "manual_review"): 1, (2, "manual_review"): 1, (2, None): 1, (3, "approved"): 1, (3, None): 1,
                   (7, "approved"): 1, (7, None): 1, (7, "manual_review"): 1}
    assert backlog_by_day(decision_history(clean_applications(raw.limit(0)))).count() == 0


def test_each_level_of_the_cube_equals_its_own_groups(spark):
    raw = rows.applications(spark, *[dict(region_code=r, product_type=p, channel=c, decision_status=d) for r, p, c, d in [
        ("a", "x", "web", "approved"), ("a", "x", None, "approved"), ("a", None, "web", "rejected"), (None, "x", "web", "approved"),
        (None, None, None, None), ("a", "x", "web", "manual_review")]])
    clean = clean_applications(raw)
    columns = ["region_code", "product_type", "channel"]
    cube = approval_cube(clean, columns).collect()
    for level in range(8):
        kept = [c for i, c in enumerate(columns) if level >> i & 1]
        want = Counter(tuple(r[c] for c in kept) for r in clean.collect())
        own = [r for r in cube if [r.all_regions, r.all_products, r.all_channels] == [c not in kept for c in columns]]
        assert {tuple(r[c] for c in kept): r.applications_count for r in own} == dict(want) and len(own) == len(want)
    assert approval_cube(clean.limit(0), columns).count() == 0


def test_largest_requests_count_an_application_once_and_are_cut_before_the_shuffle(spark):
    raw = rows.applications(spark, *[dict(application_id=i, requested_amount=a) for i, a in [
        ("a", 5.0), ("a", 9.0), ("b", 9.0), ("c", 1.0), ("d", None), (None, 99.0)]])
    top = largest_requests(raw, ["region_code"], 2)
    assert [(r.request_rank, r.application_id, r.requested_amount) for r in top.orderBy("request_rank").collect()] == [
        (1, "a", 9.0), (2, "b", 9.0)]
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2


def test_differences_count_copies(spark):
    source = spark.createDataFrame([("a", 1), ("a", 1), (None, 1), ("", 1), ("b", None)], "x string, y int")
    copy = spark.createDataFrame([("a", 1), ("", 1), ("", 1), ("b", None), ("c", 2)], "x string, y int")
    got = {tuple(r) for r in copy_differences(source, copy, ["x", "y"]).collect()}
    assert got == {("a", 1, 2, 1), (None, 1, 1, 0), ("", 1, 1, 2), ("c", 2, 0, 1)}
    assert copy_differences(source, source, ["x", "y"]).count() == 0


def test_stacking_counts_the_seven_days_before(spark):
    raw = rows.applications(spark, *[dict(application_id=i, event_time=t, requested_amount=a) for i, t, a in [
        ("a", "2026-05-01 10:00:00", 0.1), ("a", "2026-05-01 10:00:00", 0.3), ("a", "2026-05-06 10:00:00", 9.0),
        ("b", "2026-05-08 10:00:00", 5.0), ("c", "2026-05-08 10:00:00", None), ("d", "2026-05-08 10:00:01", 1.0)]])
    got = {r.application_id: tuple(r)[3:] for r in loan_stacking(clean_applications(raw)).collect()}
    assert got == {"a": (0.3, 0, 0.0), "b": (5.0, 1, 0.3), "c": (0.0, 1, 0.3), "d": (1.0, 2, 5.0)}


def test_stacking_deals_a_busy_customer_over_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(timelines, "TASK_ROWS", 10)
    start, hours = dt.datetime(2026, 5, 1), [i * i % 977 for i in range(200)]
    raw = rows.applications(spark, *[dict(application_id=str(i), event_time=str(start + dt.timedelta(hours=h)), requested_amount=float(i))
                                     for i, h in enumerate(hours)])
    found = loan_stacking(clean_applications(raw))
    assert found.rdd.getNumPartitions() == 40
    before = {str(i): [float(j) for j, other in enumerate(hours) if h - 168 <= other < h] for i, h in enumerate(hours)}
    assert {r.application_id: tuple(r)[4:] for r in found.collect()} == {i: (len(a), sum(a)) for i, a in before.items()}


def test_late_rows_join_sessions_across_restarts(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))

    def arrive(*times):
        rows.applications(spark, *[dict(event_time=f"2026-05-01 {t}") for t in times]).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(APPLICATION_SCHEMA).parquet(landing)
        sessions_to_table(clean_applications(stream), output, checkpoint)
        found = read_sessions(spark, output).orderBy("session_start").collect()
        return [(f"{r.session_start:%H:%M:%S}", f"{r.session_end:%H:%M:%S}", r.applications_count) for r in found]

    assert arrive("10:00:00", "12:00:00", "12:59:59") == [("10:00:00", "10:00:00", 1), ("12:00:00", "12:59:59", 2)]
    assert arrive("14:00:00") == [("10:00:00", "10:00:00", 1), ("12:00:00", "12:59:59", 2), ("14:00:00", "14:00:00", 1)]
    assert arrive("11:00:00", "13:59:59") == [("10:00:00", "14:00:00", 6)]
