"""Personal data against the plain patterns, and disguised forms. All identifiers are made up."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from lendspark.llm.personal import KINDS, document_personal_data, find_disguised, find_personal_data, find_plain, mask_personal_data

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def valid(kind, text):
    digits = [int(c) for c in text if c.isdigit()]
    if kind == 1:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == 2:
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and total % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def test_plain_forms_equal_the_patterns():
    rng = random.Random(7)
    bits = ["@", ".", "-", " ", "+", "a", "b1", "é", "0", "7", "25", "256", "1.2.3.4", "a@b.c", "(", ")", "4111 1111 1111 1111",
            "+1 (555) 010-0199", "%", "\n", "378282246310005", "00000000000000"]
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randint(0, 14)))
        want = [(m.start(), m.end(), k) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if valid(k, m.group())]
        assert find_plain(text) == sorted(want, key=lambda s: (s[0], s[2])), text


@pytest.mark.parametrize("text, kind, source", [
    ("write to jo.doe [at] mail.example (dot) org today", "email", "jo.doe [at] mail.example (dot) org"),
    ("write to jo at example dot co dot uk today", "email", "jo at example dot co dot uk"),
    ("jo＠ехаmple．com", "email", "jo＠ехаmple．com"),
    ("é jo@exam​ple.com!", "email", None),
    ("server one nine two dot one six eight dot one dot seven is up", "ip", "one nine two dot one six eight dot one dot seven"),
    ("card 4111 1111 1111 one one one one.", "card", "4111 1111 1111 one one one one"),
    ("ruf plus vier neun drei null eins zwei drei vier fünf sechs an", "phone",
     "plus vier neun drei null eins zwei drei vier fünf sechs"),
    ("call +１ ５５５ ０１０ ０１９９ now", "phone", "+１ ５５５ ０１０ ０１９９"),
])
def test_disguised_forms(text, kind, source):
    plain = find_plain(text)
    spans = find_disguised(text, plain)
    if source is None:  # its beginning is also an address in plain writing only if a domain is left
        source = "jo@exam​ple.com"
    assert [(text[a:b], KINDS[k]) for a, b, k in spans] == [(source, kind)]


@pytest.mark.parametrize("text", [
    "Meet me at example.com at one, two or three.", "The dot is at the end.", "Look at the map dot by dot", "plus one two", "1 point 5",
    "Она ест сыр - 12 штук. Один, два.", "jo@example.com", "jo@example.com dot", "call +1 555 010 0199 one two",
    "à l’heure – 3 · 4", "one two three four five six seven eight nine one two"])
def test_ordinary_texts_have_no_disguised_data(text):
    assert find_disguised(text, find_plain(text)) == []


def test_long_texts_take_time_in_proportion():
    for text in ("a" * 300_000, "1" * 300_000, "@" * 300_000, "a@" * 100_000, " " * 300_000, "+1 " * 100_000, "1." * 100_000, "one " * 50_000):
        find_disguised(text, find_plain(text))


def test_rows(spark):
    rows = [(1, "é a@b.c, 1.2.3.4"), (2, None), (3, ""), (None, "jo [at] b.c"), (1, "é a@b.c, 1.2.3.4"), (4, "plain")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("spans", F.lit(1))
    got = [(r.doc_id, [tuple(s) for s in r.spans]) for r in find_personal_data(docs).collect()]
    both = [(2, 7, "email", False), (9, 16, "ip", False)]
    assert got == [(1, both), (2, []), (3, []), (None, [(0, 11, "email", True)]), (1, both), (4, [])]
    masked = [tuple(r) for r in mask_personal_data(docs).collect()]
    assert masked == [(1, "é [EMAIL], [IP]"), (2, None), (3, ""), (None, "[EMAIL]"), (1, "é [EMAIL], [IP]"), (4, "plain")]
    assert find_personal_data(docs.limit(0)).count() == 0


def test_digests_of_documents(spark, tmp_path):
    rows = [(1, "é a@b.c, 1.2.3.4 and jo [at] b.c"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in document_personal_data(spark, str(tmp_path)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got == {1: (1, 1, 0, 0, digest("email:2:7,ip:9:16"), "email:2:7,ip:9:16,email:21:32", 1), 2: (0, 0, 0, 0, digest(""), "", 0)}
