"""Edge values of parsing and rounding, repeatable samples, and reads during a snapshot."""

import pytest
from pyspark.sql import functions as F

from lendspark.functions.numeric import exact_avg, exact_sum
from lendspark.operators.approx import stratified_sample
from lendspark.operators.events import parse_for_strict_split, with_event
from lendspark.streaming.sinks import ChangelogSink, read_changelog


def test_event_parse_is_strict_per_field(spark):
    """Made-up payloads: what is not one object gives no event, a wrong field is missing alone."""
    texts = ['{"application_id":"a"} x', '{"application_id":"a"}{}', "{'application_id':'a'}", "null", "[]",
             '{"application_id":5,"loan":{"amount":7}}', '{"application_id":"a","extra":{"status":5}}',
             '{"application_id":"a","x":' + "9" * 1500 + "}", '{"application_id":"a","x":' + "[" * 1500 + "]" * 1500 + "}"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, raw_json string")
    got = {r.i: r.event for r in with_event(rows).collect()}
    assert [got[i] for i in range(5)] == [None] * 5
    assert got[5].application_id is None and got[5].loan.amount == 7
    assert [got[i].application_id for i in (6, 7, 8)] == ["a"] * 3


def test_strict_split_flags_only_known_fields(spark):
    texts = ['{"application_id":"a","extra":{"status":5}}', '{"application_id":5}', '{"loan":{"amount":"x"}}', "{} x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        F.col("t").cast("binary").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).alias("offset"), F.current_timestamp().alias("timestamp"))
    flags = {r.raw_json: r._malformed for r in parse_for_strict_split(rows).collect()}
    assert flags == dict(zip(texts, [False, True, True, True]))


def test_mean_is_rounded_once(spark):
    one = spark.range(2_000_001).select(F.when(F.col("id") == 0, 10000.0).otherwise(0.0).alias("x"))
    assert one.agg(exact_avg("x")).first()[0] == 0.0
    few = spark.createDataFrame([(-0.005,), (-0.005,), (None,)], "x double")
    assert few.agg(exact_avg("x"), exact_sum("x")).first()[:] == (-0.01, -0.01)
    assert spark.createDataFrame([(1e30,), (1.0,)], "x double").agg(exact_sum("x")).first()[0] == pytest.approx(1e30)


def test_sample_does_not_depend_on_splits(spark, tmp_path):
    spark.range(20_000).select("id", F.lit("x").alias("status")).repartition(4).write.parquet(str(tmp_path / "t"))
    before, seen = spark.conf.get("spark.sql.files.maxPartitionBytes"), []
    try:
        for size in ("16k", "128m"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = spark.read.parquet(str(tmp_path / "t")).select(
                "*", F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("r"))
            seen.append(sorted(r.id for r in stratified_sample(rows, "status", {}, 0.1, 3, ["f", "r"]).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert seen[0] == seen[1] and 1700 < len(seen[0]) < 2300


def test_replayed_snapshot_batch_hides_no_key(spark, tmp_path):
    path = str(tmp_path / "log")
    sink = ChangelogSink(path, keys=["k"], compact_every=2)
    batches = [spark.createDataFrame([(k, i)], "k string, v int") for i, k in enumerate("abc")]
    for i, batch in enumerate(batches):
        sink(batch, i)
    ChangelogSink(path)(batches[2], 2)  # the replay as far as its first write
    assert sorted(tuple(r) for r in read_changelog(spark, path, ["k"]).collect()) == [("a", 0), ("b", 1), ("c", 2)]
