"""Near-duplicate groups against a brute-force comparison of all pairs."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from lendspark.llm.minhash import MINIMA, _floor, drop_near_duplicates, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    words = WORD.findall((text or "").translate(LOWER))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def expected(rows, size):
    sets = {i: shingles(t, size) for i, t in rows}
    component = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def made_up_texts():
    """Invented texts: copies with some words changed, chains of edits, and odd rows."""
    rng = random.Random(7)
    vocabulary = [f"w{i}é" for i in range(400)]
    rows = []
    for _ in range(12):
        text = rng.choices(vocabulary, k=rng.choice([30, 90, 200]))
        for _ in range(rng.choice([1, 4, 25])):
            rows.append(" ".join(text))
            copy = list(text)
            for _ in range(rng.choice([0, 1, 1, 2])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            text = copy if rng.random() < 0.5 else text
    rows += [None, "", " \t\n", "one", "ONE", "one two", "É", "é", "a b c d", "x " * 3000, "X " * 2999]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("size", [4, 5])
def test_equals_all_pairs(spark, size):
    rows = made_up_texts()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs, size).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected(rows, size)
    assert len(got) == len(rows)


def test_odd_rows_and_clashing_columns(spark):
    long = " ".join(f"v{i}" for i in range(40))
    docs = spark.createDataFrame(
        [(1, long, 1), (1, long, 2), (2, long + " end", 3), (None, long, 4), (3, None, 5)],
        "doc_id long, text string, component_id int").withColumn("id", F.lit("x")).withColumn("bucket", F.lit(None))
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    rest = sorted(r.component_id for r in left.collect())
    assert rest in ([1, 4, 5], [2, 4, 5])  # the first two rows repeat one document
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_signatures_lose_no_more_pairs_than_bands():
    least = math.ceil(_floor(0.8) * MINIMA)
    lost = sum(math.comb(MINIMA, k) * 0.8 ** k * 0.2 ** (MINIMA - k) for k in range(least))
    assert lost < 1 / 300_000


def test_texts_that_share_a_doc_id_are_kept(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    docs = spark.createDataFrame([(3, a), (5, a), (5, b), (5, c), (6, b), (7, c + " end"), (5, b)], "doc_id long, text string")
    left = drop_near_duplicates(docs)
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(3, a), (5, b), (5, c), (7, c + " end")]
