"""Decision history, arrival delays and column profiles on small invented rows."""

import datetime as dt
from collections import defaultdict

import numpy as np

from lendspark.operators.applications import clean_applications, decision_history
from lendspark.operators.latency import delay_percentiles
from lendspark.operators.quality import column_profile
from tests import rows


def test_history_joins_equal_neighbours_and_leaves_the_last_period_open(spark):
    at = ["2026-05-01 10:00:00", "2026-05-01 11:00:00", "2026-05-01 12:00:00", "2026-05-01 13:00:00"]
    raw = rows.applications(
        spark, dict(event_time=at[0], decision_status=None), dict(event_time=at[1], decision_status=None),
        dict(event_time=at[2], decision_status="approved"), dict(event_time=at[2], decision_status="rejected"),
        dict(event_time=at[2], decision_status=None), dict(event_time=at[3], decision_status="Rejected"),
        dict(event_time="soon"), dict(application_id=None))
    periods = decision_history(clean_applications(raw)).selectExpr(
        "date_format(valid_from, 'mm') is not null", "(unix_seconds(valid_to) - unix_seconds(valid_from)) / 3600",
        "decision_status").orderBy("decision_status").collect()
    assert [tuple(p) for p in periods] == [(True, 2.0, None), (True, None, "Rejected"), (True, 1.0, "rejected")]


def test_percentiles_equal_those_of_all_sorted_delays(spark):
    rng = np.random.default_rng(5)
    found = [(dt.date(2026, 5, 1 + i % 3), int(x)) for i, x in enumerate(rng.integers(-3_000_000, 9_000_000, 500))]
    found += [(dt.date(2026, 5, 1), 1_500_000)] * 300 + [(dt.date(2026, 6, 1), -1)]
    by_day = defaultdict(list)
    for day, delay in found:
        by_day[day].append(delay / 1e6)
    got = delay_percentiles(spark.createDataFrame(found, "submitted_date date, delay long"), {"p50": 0.5, "p95": 0.95})
    got = {r[0]: r[1:] for r in got.collect()}
    assert got.keys() == by_day.keys()
    for day, delays in by_day.items():
        assert got[day][0] == len(delays)
        np.testing.assert_allclose(got[day][1:], np.quantile(delays, [0.5, 0.95]), atol=1e-9)


def test_profile_compares_numbers_by_value_and_covers_an_empty_table(spark):
    data = spark.createDataFrame([(" \t", 0.0), ("", -0.0), ("a", float("nan")), (None, float("nan")), ("A", None)],
                                 "t string, d double")
    assert {tuple(r) for r in column_profile(data).collect()} == {("t", 5, 1, 2, 4), ("d", 5, 1, 0, 2)}
    assert {tuple(r) for r in column_profile(data.limit(0)).collect()} == {("t", 0, 0, 0, 0), ("d", 0, 0, 0, 0)}
