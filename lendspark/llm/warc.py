"""Web archives of individually compressed records that share an embedded Zstandard dictionary.

Every file starts with the dictionary in a skippable frame, then holds one
frame per WARC record, or several where one would hold the separator. Empty skippable frames separate the records, so a file
is plain Zstandard to any decoder and still splits between tasks. Spark's text
source carries the bytes, which keeps the archive on whatever store and commit
protocol the cluster uses.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.session import work_dir
from lendspark.sources.tables import read_table

SEPARATOR = "\x50\x2a\x4d\x18\x00\x00\x00\x00"  # an empty skippable frame
DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
DICTIONARY_BYTES = 112_640
SAMPLE_RECORDS = 1000
SAMPLE_RECORD_BYTES = 32_768
LEVEL = 6
_RECORD_ID = "<urn:page:%d>"
_UNNAMED_ID = "<urn:sha1:%s>"  # of url and payload digest


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload, usedforsecurity=False).digest()).decode()


def _record_id(page_id: int | None, url: str | None, payload: bytes) -> str:
    if page_id is not None:
        return _RECORD_ID % page_id
    return _UNNAMED_ID % payload_digest(f"{payload_digest(payload)} {url or ''}".encode())


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload if it refers to another page's record."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {_record_id(page_id, url, payload)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {urllib.parse.quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}"]
    if refers_to is not None:
        headers += [f"WARC-Refers-To: {_RECORD_ID % refers_to}",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of one record: page_id, url, record_type, refers_to, payload_digest, payload_bytes and payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][len("<urn:page:"):-1]) if fields.get(name, "").startswith("<urn:page:") else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": page("WARC-Record-ID"), "url": urllib.parse.unquote(fields["WARC-Target-URI"]),
            "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
            "payload_bytes": int(http.rpartition(b": ")[2]), "payload": None if revisit else payload}


def build_dictionary(pages: DataFrame) -> bytes:
    """A dictionary trained on records of about SAMPLE_RECORDS pages of at most SAMPLE_RECORD_BYTES."""
    small = pages.where(F.octet_length("html") <= SAMPLE_RECORD_BYTES)
    every = max(1, small.count() // SAMPLE_RECORDS)
    rows = small.where(F.pmod(F.xxhash64("page_id"), F.lit(every)) == 0).limit(2 * SAMPLE_RECORDS).collect()
    records = [warc_record(r.page_id, r.url, r.html.encode(), None, "2000-01-01T00:00:00Z") for r in rows]
    records = [r for r in records if SEPARATOR.encode() not in r]
    header = warc_record(0, None, b"", None, "")
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:  # too few records to train on: their own bytes serve as well
        trained = b"".join([header, *records])[-DICTIONARY_BYTES:]
    return trained if SEPARATOR.encode() not in trained else header


def packed_record(packer: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """The record in one frame, or in as many as it takes to keep the separator out of them."""
    frame = packer.compress(record)
    if SEPARATOR.encode() not in frame:
        return frame
    half = len(record) // 2
    return packed_record(packer, record[:half]) + packed_record(packer, record[half:])


def unpacked_record(unpacker: zstandard.ZstdDecompressor, frames: bytes) -> bytes:
    """The content of consecutive frames."""
    parts = []
    while frames:
        reader = unpacker.decompressobj()
        parts.append(reader.decompress(frames))
        frames = reader.unused_data
    return b"".join(parts)


def write_archive(pages: DataFrame, folder: str) -> None:
    """Write a record per row of `pages` (page_id, url, html; others ignored) into the new folder.

    Of the pages with equal payloads the one with the smallest page_id is a
    response and the others are revisits that refer to it. NULL html is an empty
    payload. A page without page_id gets a record id made from its url and payload,
    and is a revisit only of a page that has one. Rows that repeat both page_id and
    html each get a record, with the same record id.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    dictionary = build_dictionary(rows)
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    shared = pages.sparkSession.sparkContext.broadcast(dictionary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frame = lambda values: pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["frame"])
        raw = shared.value
        yield frame([DICTIONARY_MAGIC + len(raw).to_bytes(4, "little") + raw])
        packer = zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(raw))
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                frames = []
                for r in batch.slice(start, 200).to_pylist():
                    refers_to = r["first"] if r["first"] != r["page_id"] else None
                    record = warc_record(r["page_id"], r["url"], r["html"].encode(), refers_to, date)
                    frames.append(packed_record(packer, record))
                yield frame(frames)

    records = rows.join(firsts.drop("n"), "digest", "left").select("page_id", "url", "html", "first")
    (records.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value"))
     .write.option("lineSep", SEPARATOR).text(folder))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive folder, with the fields of `parse_record`; revisits have a NULL payload."""
    frames = spark.read.option("lineSep", SEPARATOR).text(folder).select(F.col("value").cast("binary").alias("frame"))
    leading = F.substring("frame", 1, 4) == F.lit(DICTIONARY_MAGIC)
    found = frames.where(leading).limit(1).collect()
    shared = spark.sparkContext.broadcast(bytes(found[0].frame[8:]) if found else b"")
    schema = ("page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
              "payload binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(shared.value))
        kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                           ("payload", pa.binary())])
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = [parse_record(unpacked_record(unpack, f)) for f in batch.column(0).slice(start, 200).to_pylist()]
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return frames.where(~leading).mapInArrow(run, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records as read back."""
    folder = work_dir(spark, "archive")
    write_archive(read_table(spark, tables_dir, "pages"), folder)
    return read_archive(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
