"""Passage removal, quality scores and shards on small made-up documents."""

import random
import re

from pyspark.sql import functions as F

from lendspark.llm.passages import drop_repeated_passages, repeated_windows
from lendspark.llm.quality import drop_low_quality, fit_quality, quality_scores
from lendspark.llm.sharding import shard_documents


def test_passages_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"v{i}é" for i in range(300)]
    shared = [rng.choices(words, k=n) for n in (9, 10, 11, 30, 80)]
    texts = []
    for _ in range(80):
        parts = [rng.choices(words, k=rng.randint(0, 30)), rng.choice(shared), rng.choices(words, k=5), rng.choice(shared)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(w for p in parts for w in p))
    texts += [None, "", "  ", "few words", "same " * 40, "same " * 30, texts[0], texts[0], texts[5]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("rest", F.col("doc_id") * 2)
    got = {r.doc_id: r for r in drop_repeated_passages(docs, window=10).collect()}
    first = {}
    for i, text in enumerate(texts):
        split = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(split)
        for a in range(len(split) - 9):
            if first.setdefault(tuple(split[a:a + 10]), i) < i:
                gone[a:a + 10] = [True] * 10
        row = got[i]
        assert (row.n_words, row.n_removed, row.rest) == (len(split), sum(gone), 2 * i)
        assert row.text == (" ".join(w for w, g in zip(split, gone) if not g) if any(gone) else text)
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_passages_of_rows_without_or_with_the_same_id(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (4, text), (4, text), (5, text)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed) for r in drop_repeated_passages(docs).collect())
    assert got == [("4", 0), ("4", 0), ("5", 60), ("None", 0)]


def test_only_the_copied_text_of_a_doc_id_goes(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    docs = spark.createDataFrame([(3, a), (5, a), (5, b)], "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in drop_repeated_passages(docs).collect()) == [(3, a), (5, ""), (5, b)]


def test_windows_are_equal_only_if_both_hashes_are(spark):
    windows = [(10, 1, 7, 1), (20, 2, 7, 2), (30, 3, 7, 1), (30, 3, 8, 1)]
    got = repeated_windows(spark.createDataFrame(windows, "row long, doc_id long, hash long, second int")).collect()
    assert [(r.row, [tuple(w) for w in r.removed]) for r in got] == [(30, [(7, 1)])]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(4)
    words = [a + b for a in ("th", "er", "on", "an", "re") for b in ("e", "in", "at", "ou", "ly")]
    good = [" ".join(rng.choices(words, k=60)) + "." for _ in range(120)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choices(words, k=60)) for _ in range(60)] + [
        (rng.choice(words) + " ") * 60 for _ in range(60)]
    rows = [(i, t, q) for i, (t, q) in enumerate([(t, 1) for t in good] + [(t, 0) for t in bad])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").withColumn("score", F.lit("own"))
    model = fit_quality(docs, docs.where("doc_id % 2 = 0").select("doc_id", "quality"))
    scored = quality_scores(docs, model).where("doc_id % 2 = 1").collect()
    assert sum(r.predicted == r.quality for r in scored) >= 0.97 * len(scored)
    odd = spark.createDataFrame([(1, None), (2, ""), (None, good[0]), (2, "a")], "doc_id long, text string")
    assert sorted(r.score for r in quality_scores(odd, model).collect())[:3] == [0.0] * 3
    assert {r.score for r in quality_scores(odd, None).collect()} == {0.5}
    left = drop_low_quality(docs, docs.select("doc_id", "quality"))
    assert left.columns == docs.columns and {r.score for r in left.collect()} == {"own"}
    assert fit_quality(docs.limit(0), docs.select("doc_id", "quality")) is None


def test_shards(spark):
    rng = random.Random(5)
    texts = ["x" * rng.randint(0, 400) + str(rng.random()) for _ in range(1500)] + ["hot text " * 20] * 700 + [None, "", "é"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = shard_documents(docs, 5).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(5)]
    assert sum(sizes) == sum(len((t or "").encode()) + 1 for t in texts) and max(sizes) - min(sizes) < 0.03 * max(sizes)
    for s in range(5):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))
    assert shard_documents(docs.limit(0)).count() == 0
    assert {r.shard for r in shard_documents(docs.limit(1)).collect()} <= set(range(16))
