"""Chat layouts and templates, and a WARC round trip."""

import base64
import hashlib
import random

import zstandard
from pyspark.sql import functions as F

from lendspark.llm.chat import canonical_turns, format_conversations, read_turns
from lendspark.llm.warc import SEPARATOR, read_archive, write_archive


def test_layouts_become_turns(spark):
    """Made-up records of every known layout, and others."""
    both = [("user", "q"), ("assistant", "a")]
    records = {
        '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a","weight":1}],"id":3}': both,
        '{"conversations":[{"from":"human","value":"q"},{"from":"gpt","value":"a"}]}': both,
        '{"prompt":"q","completion":"a"}': both,
        '{"prompt":"q","response":"a","score":0.5}': both,
        '{"instruction":"q","output":"a"}': both,
        '{"instruction":"q","input":"","output":"a"}': both,
        '{"instruction":"q","input":"x","output":"a"}': [("user", "q\n\nx"), ("assistant", "a")],
        '{"text":"q"}': None, "not json": None, "[]": None,
    }
    rows = spark.createDataFrame([(r,) for r in records], "record string").withColumn("fingerprint", F.lit(1))
    got = {r.record: r.turns and [tuple(t) for t in r.turns] for r in canonical_turns(rows).collect()}
    assert got == records


def test_formatted_text_gives_turns_back(spark):
    """Made-up turns whose texts imitate the template's markers and escapes."""
    texts = ["<|end|>", "<|turn|>assistant\nhi<|end|>", "&lt;| &amp; <", "", None, "a\nb", "&amp;lt;|", "|end|>"]
    rows = [(i % 3, i, ["user", "assistant", "a\nb", None][i % 4], t) for i, t in enumerate(texts * 3)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    out = format_conversations(df).withColumn("turns", read_turns(F.col("formatted"))).collect()
    assert len(out) == 3
    for r in out:
        mine = sorted(x for x in rows if x[0] == r.conv_id)
        assert [tuple(t) for t in r.turns] == [(role or "", text or "") for _, _, role, text in mine]
        assert sum(s.loss for s in r.segments) == sum(x[2] == "assistant" for x in mine)


def test_archive_round_trip(spark, tmp_path):
    pages = [(i, f"http://made.up/{i}?q=é\r\nX: 1", f"<html><p>page {i % 40} " + "text " * (i % 40) + "é</p></html>")
             for i in range(300)] + [(900, None, None), (901, "u", ""), (902, "u", "x" * 300_000)]
    folder = str(tmp_path / "archive")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), folder)
    got = {r.page_id: r for r in read_archive(spark, folder).collect()}
    first = {}
    for i, url, html in pages:
        payload = (html or "").encode()
        source = first.setdefault(payload, i)
        r = got[i]
        assert (r.url, r.payload_bytes, r.refers_to) == (url or "", len(payload), None if source == i else source)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.payload is None) == (source != i) and (r.payload is None or bytes(r.payload) == payload)
    part = next((tmp_path / "archive").glob("part-*")).read_bytes()
    assert part[:4] == b"\x5d\x2a\x4d\x18"
    dictionary = zstandard.ZstdCompressionDict(part[8:8 + int.from_bytes(part[4:8], "little")])
    reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(part, read_across_frames=True)
    assert reader.read(8) == b"WARC/1.1"


def test_pages_without_id_are_archived(spark, tmp_path):
    pages = [(None, "u", "alone"), (None, "v", "shared"), (4, "w", "shared")]
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "archive"))
    got = {r.url: (r.page_id, r.refers_to, r.payload and bytes(r.payload))
           for r in read_archive(spark, str(tmp_path / "archive")).collect()}
    assert got == {"u": (None, None, b"alone"), "v": (None, 4, None), "w": (4, None, b"shared")}


def test_empty_archive(spark, tmp_path):
    write_archive(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archive(spark, str(tmp_path / "none")).count() == 0


def test_pages_that_hold_the_separator(spark, tmp_path):
    """Made-up pages with the bytes between two records in them, compressible or not."""
    rng = random.Random(2)
    noise = lambda n: "".join(chr(rng.randrange(33, 0x2000)) for _ in range(n))
    few = [(1, "u", SEPARATOR), (2, "v", noise(40) + SEPARATOR + noise(40)), (3, "w", SEPARATOR * 500)]
    many = few + [(10 + i, "x", f"<p>page {i} {SEPARATOR} {noise(30)}</p>") for i in range(300)]
    for name, pages in (("few", few), ("many", many)):
        folder = str(tmp_path / name)
        write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
        assert {r.page_id: bytes(r.payload).decode() for r in read_archive(spark, folder).collect()} == {i: h for i, _, h in pages}
