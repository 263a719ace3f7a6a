from pyspark.sql import functions as F

from lendspark.functions.jsonlines import line_check
from lendspark.schemas import LINE_SCHEMA


def lines_df(spark, texts, file_name="f1.jsonl"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


CHECKS = {
    "": (None, None),
    '  {"application_id": "a"}  ': (None, "a"),
    '{"application_id": "a", "application_id": "b"}': (None, "b"),
    '{"x": NaN, "y": Infinity}': (None, None),
    '{"application_id": null}': (None, None),
    '{"application_id": "k", "\\ud800": 1}': (None, "k"),
    '{"application_id": "k", "n": ' + "9" * 5000 + "}": (None, "k"),
    '{"application_id": "k", "n": ' + "[" * 3000 + "]" * 3000 + "}": (None, "k"),
    "   ": ("not_json", None),
    '{"a": 1} trailing': ("not_json", None),
    '{"a": 1}, {"a": 2}': ("not_json", None),
    '{"a": 1}], [{"a": 2}': ("not_json", None),
    "{'a': 1}": ("not_json", None),
    '{"a": ': ("not_json", None),
    "[1]": ("not_object", None),
    '"text"': ("not_object", None),
    "null": ("not_object", None),
    '{"application_id": 5}': ("bad_key", None),
}


def test_line_check(spark):
    """Made-up lines around what counts as one JSON object."""
    rows = spark.createDataFrame([(t,) for t in CHECKS], "line string").select("line", line_check(F.col("line")).alias("c"))
    assert {r.line: tuple(r.c) for r in rows.collect()} == CHECKS


def test_read_lines_numbers_lines_across_splits(spark, tmp_path):
    from lendspark.sources.text import read_lines
    for n in range(3):
        (tmp_path / f"f{n}.jsonl").write_text("\n".join(f"{n}:{i + 1}" for i in range(500)) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        for limit in (0, 100):
            rows = read_lines(spark, str(tmp_path), max_broadcast_splits=limit).collect()
            assert len(rows) == 1500
            assert all(r.line == f"{r.file_name[-7]}:{r.line_number}" for r in rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_publish_job_reports_stats(spark, tmp_path):
    from lendspark.plans.jobs import run_publish
    df = lines_df(spark, ['{"application_id": "a"}', "[1]"], "bad.jsonl").unionByName(
        lines_df(spark, ['{"application_id": "é"}', '{"application_id": "b"}'], "good.jsonl"))
    result = run_publish(spark, df, outbox=str(tmp_path / "topic"), report_dir=str(tmp_path / "report"))
    stats = result.stats.first()
    assert (stats.messages_count, stats.payload_bytes, stats.payload_mib) == (2, 47, 0.0)
    assert spark.read.parquet(str(tmp_path / "topic")).count() == 2
    assert spark.read.parquet(str(tmp_path / "report" / "invalid_lines")).count() == 1
