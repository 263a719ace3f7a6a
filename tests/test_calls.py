import datetime as dt

import pytest

from lendspark.operators import calls as ops
from lendspark.operators.quality import exact_duplicates, key_violations, time_format_violations
from lendspark.schemas import CALL_COLUMNS, CALL_SCHEMA
from lendspark.sources import keyed_table
from tests.rows import calls


def test_time_range_compares_text(spark):
    df = calls(spark, {"call_time": "2026-05-03 07:05:00"}, {"call_time": "2026-5-3 7:05:00"},
               {"call_time": "0000-00-00 00:00:00"}, {"call_time": None})
    r = ops.call_time_range(df).first()
    assert (r.min_call_time, r.max_call_time) == ("0000-00-00 00:00:00", "2026-5-3 7:05:00")
    empty = ops.call_time_range(spark.createDataFrame([], CALL_SCHEMA)).first()
    assert (empty.min_call_time, empty.max_call_time) == (None, None)
    assert ops.row_count(spark.createDataFrame([], CALL_SCHEMA)).first().rows_count == 0


def test_status_groups_are_exact(spark):
    df = calls(spark, {"call_status": "answered", "duration_sec": 10}, {"call_status": "Answered", "duration_sec": -1},
               {"call_status": "answered", "duration_sec": None}, {"call_status": None, "duration_sec": 5})
    got = {r.call_status: (r.calls_count, r.avg_duration_sec) for r in ops.calls_by_status(df).collect()}
    assert got == {"answered": (2, 10.0), "Answered": (1, -1.0), None: (1, 5.0)}
    assert ops.calls_by_status(df).first().call_status == "answered"


def test_campaign_rates(spark):
    df = calls(spark, {"call_status": "missed"}, {}, {"client_response": "not_interested"},
               {"campaign_type": "x", "call_status": "busy"})
    got = {r.campaign_type: (r.calls_count, r.answered_count, r.interested_count, r.answer_rate, r.interest_rate)
           for r in ops.campaign_response_rates(df).collect()}
    assert got == {"cash_loan": (3, 2, 1, 0.6667, 0.5), "x": (1, 0, 0, 0.0, None)}


def test_calls_by_day_and_follow_ups(spark):
    df = calls(spark, {"duration_sec": 10}, {"duration_sec": None, "follow_up_required": False},
               {"call_time": "2026-05-01T10:00:00", "duration_sec": 3}, {"call_time": "2026-05-02 10:00:00.000"})
    got = {(r.call_date, r.call_status): (r.calls_count, r.duration_total_sec, r.follow_ups)
           for r in ops.calls_by_day(df).collect()}
    assert got == {(dt.date(2026, 5, 1), "answered"): (2, 10, 1), (None, "answered"): (2, 103, 2)}
    q = ops.follow_up_queue(df.union(calls(spark, {"client_id": None}))).collect()
    assert [(r.client_id, r.follow_up_calls, r.last_follow_up_time) for r in q] == \
        [("client_1", 3, dt.datetime(2026, 5, 1, 10, 0))]


def test_format_violations(spark):
    df = calls(spark, {"call_id": "a"}, {"call_id": "b", "call_time": None}, {"call_id": "c", "call_time": "2026-13-01 00:00:00"},
               {"call_id": "d", "call_time": "2026-05-01 10:00:00 "})
    got = [(r.call_id, r.issue) for r in time_format_violations(df, "call_id", "call_time").collect()]
    assert got == [("b", "missing"), ("c", "bad_format"), ("d", "bad_format")]


def test_top_clients_ties_by_id(spark):
    df = calls(spark, {"client_id": "b"}, {"client_id": "a"}, {"client_id": "c"}, {"client_id": "c"}, {"client_id": None})
    got = [(r.call_rank, r.client_id, r.calls_count) for r in ops.top_clients_by_calls(df, 2).collect()]
    assert got == [(1, "c", 2), (2, "a", 1)]


def test_exact_percentiles_interpolate(spark):
    df = calls(spark, {"duration_sec": 10}, {"duration_sec": 20}, {"duration_sec": None},
               {"call_status": "missed", "duration_sec": 99})
    r = ops.answered_duration_percentiles(df).first()
    assert (r.answered_calls, r.median_duration_sec, r.p90_duration_sec) == (2, 15.0, 19.0)


def test_exact_dedup_counts_copies(spark):
    df = calls(spark, {}, {}, {"duration_sec": 1}, {"call_id": None}, {"call_id": None})
    got = sorted((r.call_id, r.duration_sec, r.copies) for r in exact_duplicates(df, CALL_COLUMNS).collect()
                 if r.call_id)
    assert got == [("call_1", 1, 1), ("call_1", 100, 2)]


def test_key_violations(spark):
    df = calls(spark, {"call_id": "a"}, {"call_id": "a"}, {"call_id": "b"}, {"call_id": None})
    assert {(r.call_id, r.rows_count) for r in key_violations(df, "call_id").collect()} == {("a", 2), (None, 1)}


def test_checked_append(spark, tmp_path):
    path = str(tmp_path / "calls")
    first = calls(spark, {"call_id": "a"}, {"call_id": "b"})
    assert keyed_table.checked_append(spark, first, path, "call_id", CALL_SCHEMA).count() == 0
    bad = calls(spark, {"call_id": "b"}, {"call_id": "c"})
    v = keyed_table.checked_append(spark, bad, path, "call_id", CALL_SCHEMA, fail=False).collect()
    assert [(r.call_id, r.existing_rows, r.incoming_rows) for r in v] == [("b", 1, 1)]
    assert spark.read.parquet(path).count() == 2
    with pytest.raises(keyed_table.KeyViolation):
        keyed_table.checked_append(spark, bad, path, "call_id", CALL_SCHEMA)


def test_merging_a_batch_again_changes_nothing(spark, tmp_path):
    from lendspark.plans.jobs import run_call_upsert
    table, rejected = str(tmp_path / "t"), str(tmp_path / "r")
    calls(spark, {"call_id": "a", "duration_sec": 1}, {"call_id": "a", "duration_sec": 2}, {"call_id": "b"},
          {"call_id": None}).write.parquet(table)
    batch = calls(spark, {"call_id": "a", "duration_sec": 3}, {"call_id": "c"}, {"call_id": "c"}, {"call_id": None})
    seen = []
    for _ in range(2):
        run_call_upsert(spark, batch, table, rejected)
        seen.append([sorted(map(str, spark.read.parquet(p).drop("source" if p == table else "").collect()))
                     for p in (table, rejected)])
    assert seen[0] == seen[1]
    assert len(seen[0][0]) == 2 and len(seen[0][1]) == 5


def test_upsert(spark):
    existing = calls(spark, {"call_id": "a", "duration_sec": 1}, {"call_id": "b", "duration_sec": 1},
                     {"call_id": "d", "duration_sec": 1}, {"call_id": "d", "duration_sec": 2},
                     {"call_id": "e"}, {"call_id": "e"})
    incoming = calls(spark, {"call_id": "b", "duration_sec": 9}, {"call_id": "c", "duration_sec": 9},
                     {"call_id": None}, {"call_id": "e"})
    merged, rejected = keyed_table.upsert(existing, incoming, "call_id", CALL_COLUMNS)
    got = sorted((r.call_id, r.duration_sec, r.source) for r in merged.collect())
    assert got == [("a", 1, "records"), ("b", 9, "updates"), ("c", 9, "updates"), ("e", 100, "updates")]
    assert sorted((r.call_id or "", r.source) for r in rejected.collect()) == \
        [("", "updates"), ("d", "records"), ("d", "records")]
    again, _ = keyed_table.upsert(merged.drop("source"), incoming, "call_id", CALL_COLUMNS)
    assert sorted(tuple(r)[:9] for r in again.collect()) == sorted(tuple(r)[:9] for r in merged.collect())


def test_catalog_table_load(spark, tmp_path):
    name = "calls_loaded_in_test"
    location = str(tmp_path / "catalog_calls")
    first = calls(spark, {"call_id": "a"}, {"call_id": "b"})
    assert keyed_table.load_catalog_table(spark, first, name, "call_id", CALL_SCHEMA, location).count() == 0
    again = keyed_table.load_catalog_table(spark, calls(spark, {"call_id": "b"}), name, "call_id", CALL_SCHEMA)
    assert [(r.call_id, r.existing_rows, r.incoming_rows) for r in again.collect()] == [("b", 1, 1)]
    assert spark.table(name).count() == 2
    spark.sql(f"DROP TABLE {name}")


def test_change_report_skips_ambiguous_ids(spark):
    existing = calls(spark, {"call_id": "a", "duration_sec": 1}, {"call_id": "a", "duration_sec": 1},
                     {"call_id": "b"}, {"call_id": "c"}, {"call_id": "c", "call_status": "missed"},
                     {"call_id": None})
    incoming = calls(spark, {"call_id": "a", "duration_sec": 2, "follow_up_required": None}, {"call_id": "b"},
                     {"call_id": "c"}, {"call_id": None, "duration_sec": 5})
    got = {r.call_id: (r.changed_columns, r.changes_count)
           for r in keyed_table.change_report(existing, incoming, "call_id", CALL_COLUMNS).collect()}
    assert got == {"a": (["duration_sec", "follow_up_required"], 2), "b": ([], 0)}
