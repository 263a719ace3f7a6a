"""Reports that watch incoming data, and alerts for overdue reviews, on small invented rows."""

import random

from pyspark.sql import functions as F

from lendspark.operators.applications import clean_applications, credit_score_drift
from lendspark.operators.fields import field_profile
from lendspark.schemas import APPLICATION_COLUMNS, APPLICATION_SCHEMA
from lendspark.streaming.reviews import PARTS, overdue_reviews_to_parquet
from tests.rows import applications, messages


def test_alerts_come_once_and_waits_survive_restarts(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))

    def arrive(*events):
        applications(spark, *[dict(application_id=i, event_time=f"2026-05-{t}", decision_status=s) for i, t, s in events]
                     ).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(APPLICATION_SCHEMA).parquet(landing)
        overdue_reviews_to_parquet(clean_applications(stream), output, checkpoint)
        found = spark.read.parquet(output).collect()
        return sorted((r.application_id, f"{r.waiting_since:%d %H:%M:%S}", f"{r.due_at:%d %H:%M:%S}") for r in found)

    review = "manual_review"
    assert arrive(("late", "01 10:00:00", review), ("late", "01 11:00:00", review), ("edge", "01 10:00:00", review),
                  ("quick", "01 10:00:00", review), ("quick", "01 10:00:00", "approved"), ("quick", "01 10:00:01", "rejected"),
                  ("same", "01 10:00:00", review), ("same", "01 10:00:00", "approved"), ("other", "01 10:00:00", "Approved"),
                  (None, "09 10:00:00", review), ("no time", "soon", review)) == []
    assert arrive(("edge", "04 10:00:00", "approved")) == []  # the stream has not passed the due time
    due = [(i, "01 10:00:00", "04 10:00:00") for i in ("late", "same")]
    assert arrive(("late", "04 10:00:01", "approved"), ("quick", "04 10:00:01", review)) == due
    assert arrive(("late", "05 10:00:00", review), ("new", "05 10:00:00", review), ("end", "20 10:00:00", "approved")) == sorted(
        [*due, ("new", "05 10:00:00", "08 10:00:00")])


def test_many_waiting_applications_share_few_states(spark, tmp_path):
    landing, output, checkpoint = (str(tmp_path / name) for name in ("in", "out", "checkpoint"))
    row = applications(spark, {"event_time": "2026-05-01 10:00:00", "decision_status": "manual_review"})
    waiting = row.drop("application_id").crossJoin(spark.range(3 * PARTS).select(F.col("id").cast("string").alias("application_id")))
    decided = waiting.where("application_id % 3 = 0").withColumns(
        {"event_time": F.lit("2026-05-02 10:00:00"), "decision_status": F.lit("approved")})
    last = applications(spark, {"application_id": "last", "event_time": "2026-05-09 10:00:00"})
    for arrival in (waiting, decided, last):
        arrival.select(*APPLICATION_COLUMNS).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(APPLICATION_SCHEMA).parquet(landing)
        query = overdue_reviews_to_parquet(clean_applications(stream), output, checkpoint)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= PARTS
    alerts = sorted(int(r.application_id) for r in spark.read.parquet(output).collect())
    assert alerts == [i for i in range(3 * PARTS) if i % 3]


def test_score_drift_is_zero_for_the_reference_month(spark):
    rows = [dict(event_time=f"2026-0{m}-01 10:00:00", credit_score=s) for m, s in [
        (5, 700), (5, 749), (5, 600), (6, 500), (6, 700), (7, 700), (7, 600), (7, None)]]
    clean = clean_applications(applications(spark, *rows, dict(event_time="soon")))
    got = {r.event_month: (r.applications_count, r.stability_index) for r in credit_score_drift(clean, "2026-05").collect()}
    assert got["2026-05"] == (3, 0.0) and got["2026-06"][0] == 2 and got["2026-07"][0] == 2
    assert got["2026-06"][1] > got["2026-07"][1] > 0
    assert credit_score_drift(clean, "2020-01").count() == 3
    assert credit_score_drift(clean.limit(0), "2026-05").count() == 0


def test_fields_of_any_depth_are_counted_once_per_message(spark):
    # Made up for the test, the broken texts included.
    texts = ['{"a": 1, "b": [{"c": null}, {"c": "x"}, {"c": "y"}, []]}', '{"a": "1", "b": [], "n": {"m": {"k": true}}}',
             '{"a": 2.5e400, "\\ud800": ' + "9" * 5000 + "}", "[1]", "1", '{"a": 1', '{"a": 1} x', "", None, b"\xff{}", b'{"a": "\xff"}']
    got = {(r.field_path, r.json_type): r.messages_count for r in field_profile(messages(spark, texts)).collect()}
    assert got == {("a", "number"): 2, ("a", "string"): 2, ("b", "array"): 2, ("b[]", "object"): 1, ("b[]", "array"): 1,
                   ("b[].c", "null"): 1, ("b[].c", "string"): 1, ("n", "object"): 1, ("n.m", "object"): 1,
                   ("n.m.k", "boolean"): 1, ("?", "number"): 1}
