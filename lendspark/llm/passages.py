"""Removal of passages that repeat word for word across documents.

Short phrases are chosen by content, so that every passage long enough to be
removed holds a chosen phrase wherever it stands. Phrases that occur in
different texts are confirmed by one grouping and sent to the shards of
documents that hold them. Each shard compiles its phrases into an Aho-Corasick
automaton and streams its documents through it once. Only the windows of words
around a located phrase are compared exactly across all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.llm.arrow import fixed_binary, list_array
from lendspark.llm.scratch import Scratch
from lendspark.llm.words import Words, slices, text_buffers
from lendspark.sources.tables import read_table

PHRASE = 8  # words
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _rolling(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) over each run of `width` values."""
    held = 1
    while 2 * held <= width:
        values = pick(values[:-held], values[held:])
        held *= 2
    return pick(values[:len(values) - (width - held)], values[width - held:]) if width > held else values


class Windows:
    """Windows of consecutive words in a slice of texts, and the least phrase hash in each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, window: int):
        self.words = Words(data, offsets)
        self.codes = (self.words.hash >> np.uint64(48)).astype(np.uint16)
        self.span = window - PHRASE + 1  # phrases in a window
        self.phrases = self.words.windows(PHRASE) >> np.uint64(1)
        counts = np.maximum(np.diff(self.words.first) - window + 1, 0)
        self.start = np.repeat(self.words.first[:-1] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        self.doc = np.repeat(np.arange(len(counts)), counts)
        self.least = _rolling(self.phrases, self.span, np.minimum) if len(self.start) else self.phrases[:0]

    def chosen(self) -> np.ndarray:
        """Positions of the phrases with the least hash of some window."""
        if not len(self.start):
            return self.start
        least = np.zeros(len(self.phrases) + self.span - 1, np.uint64)
        least[self.start + self.span - 1] = self.least[self.start] + np.uint64(1)
        return np.flatnonzero(_rolling(least, self.span, np.maximum) == self.phrases + np.uint64(1))

    def around(self, located: np.ndarray) -> np.ndarray:
        """Which windows have their least phrase at a located position."""
        if not len(self.start):
            return np.zeros(0, bool)
        hashes = np.full(len(self.phrases), _NONE)
        hashes[located] = self.phrases[located]
        return (_rolling(hashes, self.span, np.minimum) == self.least)[self.start]


def _phrases(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffers(batch.column(2))
            for a, b in slices(offsets):
                found = Windows(data, offsets[a:b + 1], window)
                at = found.chosen()
                doc = np.searchsorted(found.words.first, at, side="right") - 1
                order = np.lexsort((found.phrases[at], doc))
                at, doc = at[order], doc[order]
                fresh = np.append(True, (found.phrases[at][1:] != found.phrases[at][:-1]) | (doc[1:] != doc[:-1]))[:len(at)]
                at, doc = at[fresh], pa.array(doc[fresh] + a)
                yield pa.RecordBatch.from_arrays(
                    [fixed_binary(found.codes[at[:, None] + np.arange(PHRASE)]), batch.column(0).take(doc),
                     batch.column(1).take(doc)], ["phrase", "text_key", "shard"])
    return run


def _letters(codes: np.ndarray) -> str:
    """Word codes as a string of one character each."""
    return (codes.astype(np.uint32) + np.uint32(0x10000)).tobytes().decode("utf-32-le")


def _locate(window: int):
    """Streams each shard's documents through the automaton of its phrases; rows come sorted by shard and kind."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, copies, automaton = None, set(), ahocorasick.Automaton()
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            shards, kinds = batch.column("shard").to_numpy(), batch.column("kind").to_numpy()
            cuts = np.flatnonzero((shards[1:] != shards[:-1]) | (kinds[1:] != kinds[:-1])) + 1
            for a, b in zip([0, *cuts], [*cuts, len(shards)]):
                part = batch.slice(a, b - a)
                if shards[a] != shard:
                    shard, copies, automaton = shards[a], set(), ahocorasick.Automaton()
                if kinds[a] == 0:
                    copies.update(zip(part.column("doc_id").to_pylist(), part.column("text_key").to_pylist()))
                elif kinds[a] == 1:
                    for phrase in part.column("phrase").to_pylist():
                        automaton.add_word(_letters(np.frombuffer(phrase, np.uint16)), 0)
                else:
                    if len(automaton) and automaton.kind != ahocorasick.AHOCORASICK:
                        automaton.make_automaton()
                    data, offsets = text_buffers(part.column("text"))
                    for c, d in slices(offsets):
                        some = part.slice(c, d - c)
                        found = Windows(data, offsets[c:d + 1], window)
                        ends = [e for e, _ in automaton.iter(_letters(found.codes))] if len(automaton) else []
                        names = zip(some.column("doc_id").to_pylist(), some.column("text_key").to_pylist())
                        copied = np.array([name in copies for name in names])
                        near = found.around(np.array(ends, np.int64) - PHRASE + 1) & ~copied[found.doc]
                        start, doc = found.start[near], found.doc[near]
                        counts = np.bincount(doc, minlength=d - c)
                        hashes = found.words.windows(window)[start] if len(start) else np.zeros(0, np.uint64)
                        seconds = found.words.second_windows(window)[start] if len(start) else np.zeros(0, np.int32)
                        order = np.lexsort((seconds, hashes, doc))
                        again = np.zeros(len(order), bool)
                        again[order[1:]] = np.logical_and.reduce([v[order[1:]] == v[order[:-1]] for v in (doc, hashes, seconds)])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.arange(row, row + d - c)), some.column("doc_id"), some.column("text"),
                             some.column("rest"), pa.array(np.diff(found.words.first)), pa.array(copied),
                             list_array(hashes.view(np.int64), counts), list_array(seconds, counts), list_array(again.astype(np.int8), counts),
                             list_array((start - found.words.first[doc]).astype(np.int32), counts)],
                            ["row", "doc_id", "text", "rest", "n_words", "copied", "hashes", "seconds", "again", "starts"])
                        row += d - c
    return run


def _cut(window: int):
    """Drops the words of the windows with the given pairs of hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            columns = ("text", "hashes", "seconds", "starts", "removed")
            for text, hashes, seconds, starts, gone in zip(*[batch.column(c) for c in columns]):
                words = Words(*text_buffers(pa.array([text.as_py()], pa.string())))
                edge = np.zeros(len(words.start) + 1, np.int64)
                pair = np.dtype([("hash", np.int64), ("second", np.int32)])
                held, removed_pairs = np.empty(len(starts), pair), np.empty(len(gone), pair)
                held["hash"], held["second"] = hashes.values.to_numpy(), seconds.values.to_numpy()
                removed_pairs["hash"], removed_pairs["second"] = (gone.values.field(n).to_numpy() for n in ("hash", "second"))
                at = starts.values.to_numpy()[np.isin(held, removed_pairs)]
                np.add.at(edge, at, 1)
                np.add.at(edge, at + window, -1)
                keep = np.cumsum(edge)[:-1] == 0
                raw = words.data.tobytes()
                texts.append(b" ".join(raw[a:b] for a, b in zip(words.start[keep], words.end[keep])))
                removed.append(len(keep) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, pa.binary()).cast(pa.string()), batch.column("rest"), batch.column("n_words"),
                 pa.array(removed, pa.int64())], ["text", "rest", "n_words", "n_removed"])
    return run


def repeated_windows(windows: DataFrame) -> DataFrame:
    """row and removed, the windows of a row that a document with a smaller doc_id holds too.

    `windows` has row, doc_id and the two hashes of each distinct window. Windows are equal if both hashes are.
    """
    keys = ["hash", "second"]
    repeated = windows.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return (windows.join(repeated, keys).where("doc_id > first")
            .groupBy("row").agg(F.collect_list(F.struct(*keys)).alias("removed")))


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """`docs` without the passages that an earlier document holds, plus n_words and n_removed.

    A passage is `window` consecutive words; a word goes if any passage over it
    also stands in a document with a smaller doc_id, judged on the texts as
    given. A text that loses words becomes its other words joined by single
    spaces; every other text stays as it is. Rows without doc_id are neither
    compared nor changed. Rows that share a doc_id take nothing from each other, and
    each of them loses only what its own text repeats.
    NULL texts stay NULL. Columns named n_words or n_removed are replaced.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "passages")
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    shards = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.struct(*[F.col(c) for c in kept if c != "text"]).alias("rest")).withColumn(
        "shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int")).withColumn("text_key", F.xxhash64("text"))
    known = rows.where("doc_id is not null and text is not null")

    keys = known.select("doc_id", "shard", F.col("text_key").alias("a"), F.crc32("text").alias("b"),
                        F.octet_length("text").alias("c"))
    first = keys.groupBy("a", "b", "c").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = keys.join(first, ["a", "b", "c"]).where("doc_id > first").select("shard", "doc_id", F.col("a").alias("text_key"))
    phrases = (known.select("text_key", "shard", "text")
               .mapInArrow(_phrases(window), "phrase binary, text_key long, shard int")
               .groupBy("phrase").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"),
                                      F.collect_set("shard").alias("shards"))
               .where("a < b").select(F.explode("shards").alias("shard"), "phrase"))

    routed = (rows.withColumn("kind", F.lit(2))
              .unionByName(copies.distinct().withColumn("kind", F.lit(0)), allowMissingColumns=True)
              .unionByName(phrases.withColumn("kind", F.lit(1)), allowMissingColumns=True))
    schema = T.StructType([
        T.StructField("row", T.LongType()), *rows.schema.fields[:3], T.StructField("n_words", T.LongType()),
        T.StructField("copied", T.BooleanType()), T.StructField("hashes", T.ArrayType(T.LongType())),
        T.StructField("seconds", T.ArrayType(T.IntegerType())), T.StructField("again", T.ArrayType(T.ByteType())),
        T.StructField("starts", T.ArrayType(T.IntegerType()))])
    located = scratch.save(routed.repartition("shard").sortWithinPartitions("shard", "kind")
                           .mapInArrow(_locate(window), schema))

    windows = located.where("doc_id is not null and size(hashes) > 0").select(
        "row", "doc_id", F.inline(F.arrays_zip("hashes", "seconds", "again"))).toDF("row", "doc_id", "hash", "second", "again")
    removed = repeated_windows(windows.where("again = 0").drop("again"))

    doubtful = located.where("size(hashes) > 0").join(removed, "row", "left")
    all_gone = F.col("copied") & (F.col("n_words") >= window)
    settled = located.where("size(hashes) = 0").select(
        F.when(all_gone, "").otherwise(F.col("text")).alias("text"), "rest", "n_words",
        F.when(all_gone, F.col("n_words")).otherwise(0).alias("n_removed"))
    clean = doubtful.where("removed is null").select("text", "rest", "n_words", F.lit(0).cast("long").alias("n_removed"))
    changed = doubtful.where("removed is not null").select(
        "text", "rest", "n_words", "hashes", "seconds", "starts", "removed").mapInArrow(
        _cut(window), settled.schema)
    return settled.unionByName(clean).unionByName(changed).select(
        *[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in kept], "n_words", "n_removed")


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of all documents and a digest of the words that stay after repeated passages are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return drop_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
