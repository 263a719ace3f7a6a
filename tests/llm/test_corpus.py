"""Stages of the corpus pipeline on rows that repeat."""

import random

from corpus_pipeline import keep_one_of_each_group, run


def test_repeated_rows_stay_once(spark):
    """Made-up documents: one three times, one id with two texts, and rows without doc_id."""
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (1, "a b c", "y"), (2, "d e f", "x"), (2, "g h i", "x"),
            (None, "j k l", "x"), (None, "j k l", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    left = keep_one_of_each_group(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [
        (0, "j k l"), (0, "j k l"), (1, "a b c"), (2, "d e f"), (2, "g h i")]


def made_up_corpus(spark, folder, rows):
    """Documents with columns whose names the stages use themselves, and labels for every third one."""
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'en' lang", "'s' source", "length(text) n_chars", "1 unnamed_row", "2 kept", "3 shard", "4 rest", "5 score")
    docs.write.parquet(str(folder / "documents.parquet"))
    docs.where("doc_id % 3 = 0").selectExpr("doc_id", "if(text like '%!!%', 0, 1) quality", "0 toxic").write.parquet(
        str(folder / "labels.parquet"))


def test_all_stages_in_a_row(spark, tmp_path):
    rng = random.Random(6)
    words = [a + b for a in ("th", "er", "on", "an", "re") for b in ("e", "in", "at", "ou", "ly")]
    good = [" ".join(rng.choices(words, k=150)) + "." for _ in range(60)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(words, k=150)) for _ in range(60)]
    rows = [*enumerate(good + bad), (200, good[1]), (201, None), (202, ""), (203, good[2] + " more"), (204, good[3]), (204, good[4] + " end")]
    made_up_corpus(spark, tmp_path, rows)
    packed = run(spark, str(tmp_path)).groupBy("doc_id").sum("length").collect()
    assert {r.doc_id for r in packed} == set(range(60))


def test_all_stages_without_rows(spark, tmp_path):
    made_up_corpus(spark, tmp_path, [])
    assert run(spark, str(tmp_path)).count() == 0
