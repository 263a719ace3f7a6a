"""Tables replaced in one step, and the jobs that keep stored data right, on small invented rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lendspark.operators.applications import clean_applications
from lendspark.operators.events import flatten_loan_events
from lendspark.operators.marts import MARTS, approval_mart
from lendspark.plans.erasure import erase_customers
from lendspark.plans.mart_repair import repair_marts
from lendspark.plans.topic_archive import archive_messages, read_topic_archive, rebuild_flat_table
from lendspark.schemas import CLEAN_SCHEMA, FLAT_EVENT_COLUMNS, FLAT_EVENT_SCHEMA
from lendspark.sources.switched import clear_previous, read_current, replace_table
from tests.rows import applications, event, messages


def sorted_rows(df, *columns):
    return sorted(map(repr, df.select(*columns or df.columns).collect()))


def test_a_failed_replacement_leaves_the_table_whole(spark, tmp_path):
    path, schema = str(tmp_path / "table"), spark.range(1).schema
    assert read_current(spark, path, schema).count() == 0
    spark.range(3).write.parquet(path)
    assert read_current(spark, path, schema).count() == 3
    with pytest.raises(ValueError):
        clear_previous(spark, path, schema)
    for rows in (4, 5, 6):
        with pytest.raises(Exception, match="stop here"):
            replace_table(spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("stop here"))).otherwise(F.col("id"))), path)
        assert read_current(spark, path, schema).count() == rows - 1
        replace_table(read_current(spark, path, schema).union(spark.range(1)), path)
        assert read_current(spark, path, schema).count() == rows


def test_erased_customers_leave_no_file_behind(spark, tmp_path):
    clean = clean_applications(applications(spark, dict(customer_id="a"), dict(customer_id="a"), dict(customer_id="A"), dict(customer_id=None),
                                            dict(customer_id="b"), dict(customer_id="b")))
    flat = flatten_loan_events(messages(spark, [event(customer={"customer_id": c}) for c in ("a", "c", None)] + ["no event"]))
    places = {"apps": (str(tmp_path / "apps"), CLEAN_SCHEMA), "events": (str(tmp_path / "events"), FLAT_EVENT_SCHEMA)}
    replace_table(clean, places["apps"][0])
    replace_table(flat, places["events"][0])
    asked = spark.createDataFrame([("a",), ("a",), (None,), ("nobody",)], "customer_id string")
    receipt = erase_customers(asked, places, str(tmp_path / "receipt"))
    assert {tuple(r) for r in receipt.collect()} == {("apps", "a", 2), ("events", "a", 1)}
    keeps = F.coalesce(F.col("customer_id") != "a", F.lit(True))
    assert sorted_rows(read_current(spark, *places["apps"])) == sorted_rows(clean.where(keeps).select(*CLEAN_SCHEMA.fieldNames()))
    assert read_current(spark, *places["events"]).count() == 3
    for folder in ("apps", "events"):
        for file in (tmp_path / folder).rglob("*.parquet"):
            if "_versions" not in str(file):
                assert spark.read.parquet(str(file)).where(~keeps).isEmpty()
    assert erase_customers(asked, places, str(tmp_path / "second")).isEmpty()
    assert read_current(spark, *places["events"]).count() == 3


def test_only_marts_that_differ_are_rebuilt(spark, tmp_path):
    detail = clean_applications(applications(spark, dict(channel=None), dict(channel="web"), dict(channel="web", credit_score=None),
                                             dict(event_time="soon", region_code=None)))
    marts, report = str(tmp_path / "marts"), str(tmp_path / "report")
    approval_mart(detail, *MARTS["agg_by_day"]).write.parquet(f"{marts}/agg_by_day")
    wrong = detail.where("region_code is not null and channel = 'web'").withColumn("channel", F.explode(F.array("channel", F.lit("fax"))))
    approval_mart(wrong, *MARTS["agg_by_channel"]).write.parquet(f"{marts}/agg_by_channel")
    found = {r.mart: tuple(r)[1:] for r in repair_marts(detail, marts, report).collect()}
    assert found == {"agg_by_day": (2, 2, 0, 0, 0, False), "agg_by_channel": (2, 2, 1, 1, 1, True),
                     "agg_by_region_product": (0, 2, 2, 0, 0, True)}
    for name, mart in MARTS.items():
        expected = approval_mart(detail, *mart)
        assert sorted_rows(read_current(spark, f"{marts}/{name}", expected.schema)) == sorted_rows(expected)
    assert repair_marts(detail, marts, report).where("rebuilt").isEmpty()


def test_the_archive_outlives_the_topic(spark, tmp_path):
    archive, output = str(tmp_path / "archive"), str(tmp_path / "flat")
    # Made up for the test, the broken values included.
    old = messages(spark, [event("a"), None, b"", b"\xff"], timestamp=dt.datetime(2026, 5, 1, 23, 59, 59))
    kept = messages(spark, [event("a"), "{"], first_offset=4, timestamp=dt.datetime(2026, 5, 2))
    new = messages(spark, [event("b")], partition=1, timestamp=dt.datetime(2026, 5, 3))
    for topic in (old.limit(0), old.union(kept), kept.union(new).union(new), new):
        archive_messages(topic, archive)
    whole = old.union(kept).union(new)
    found = read_topic_archive(spark, archive)
    assert sorted_rows(found, *whole.columns) == sorted_rows(whole)
    assert {(r.offset, str(r.archive_date)) for r in found.where("offset in (3, 4)").collect()} == {(3, "2026-05-01"), (4, "2026-05-02")}
    rebuild_flat_table(spark, archive, output)
    assert sorted_rows(spark.read.parquet(output), *FLAT_EVENT_COLUMNS[:-1]) == sorted_rows(flatten_loan_events(whole), *FLAT_EVENT_COLUMNS[:-1])
