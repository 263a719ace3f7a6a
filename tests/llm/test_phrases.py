"""Collocations against a count of all phrases."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lendspark.llm.phrases import collocations


def brute_force(rows, least, top):
    counts = {}
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            found.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        scored = []
        for p, a in frequent.items():
            if any(p in (q[:2], q[1:]) and 2 * m >= a for q, m in frequent.items() if len(q) > len(p)):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(m for p, m in f.items() if len(p) == 1)
        result += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(result)


def test_collocations_equal_brute_force(spark):
    rng = random.Random(12)
    words = ["Über", "a", "b", "ab", "c\x1c", "dé", "E", "f😀", "g-h", "'i"]
    passage = "one of the many long passages that return word for word in every text"
    rows = []
    for _ in range(400):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n", " ? "]) for _ in range(rng.randint(0, 30)))
        rows.append((rng.choice(["en", "en", "de", "und", None]), text + rng.choice(["", passage, passage.upper() + "!", "end " + passage])))
    rows += [("en", None), ("en", ""), ("fr", " .,"), (None, "x " * 3000), ("en", "y z " * 2000), ("es", "few words")]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)).repartition(5)
    for top in (2000, 7):
        got = sorted(tuple(r) for r in collocations(docs, least=5, top=top).collect())
        assert got == brute_force(rows, 5, top)
    assert collocations(docs.limit(0)).count() == 0
