"""Collocations from a weighted de Bruijn graph of words.

An edge is a run of three words, which leads from the node of its first two
words to the node of its last two, and its weight is how often the run occurs.
Pieces of text end in two blanks, so the weights that leave a node, runs into
these blanks included, add up to the number of times its two words occur, and
the same holds once more for single words. Every task builds the graph of its
own texts and derives these counts there. They are added up once over all
tasks. What is frequent is then compacted: runs that only ever occur
within one longer run form a path, inside which no count needs looking up.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.llm.arrow import list_array
from lendspark.llm.scratch import Scratch
from lendspark.llm.words import mix
from lendspark.sources.tables import read_table

WORDS = 1_000_000  # in the graph of a task at once, or one text; three codes of so many distinct words fit 64 bits
PARCELS = 4096  # counts travel in parcels, each phrase always in the same one
_PIECE_END = re.compile(rb"[.,;:!?\x0A-\x0D]")


def _summed(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of sorted ones, and the sum of the weights of each."""
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(weights, starts)


def _graph_counts(words: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Phrases of up to three words, their counts and hashes; every piece in `words` is followed by two empty words."""
    coded = pa.array(words, pa.binary()).dictionary_encode()
    names, code = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
    size, blank = len(names), pc.index(names, b"").as_py()
    first = np.flatnonzero(code != blank)
    edges, weights = np.unique((code[first] * size + code[first + 1]) * size + code[first + 2], return_counts=True)
    nodes, flows = _summed(edges // size, weights)
    singles, totals = _summed(nodes // size, flows)
    whole, paired = edges % size != blank, nodes % size != blank
    edges, weights, nodes, flows = edges[whole], weights[whole], nodes[paired], flows[paired]

    hashes = np.fromiter((zlib.crc32(n) for n in names.to_pylist()), np.uint64, size)
    phrases, keys = [names.take(pa.array(singles))], [hashes[singles]]
    for parts in ((nodes // size, nodes % size), (edges // size // size, edges // size % size, edges % size)):
        phrases.append(pc.binary_join_element_wise(*[names.take(pa.array(p)) for p in parts], b" "))
        key = np.zeros(len(parts[0]), np.uint64)
        for p in parts:
            key = mix(key ^ hashes[p])
        keys.append(key)
    phrases.append(pa.array([b""], pa.binary()))
    keys.append(np.zeros(1, np.uint64))
    return (pa.concat_arrays(phrases), np.concatenate([totals, flows, weights, [totals.sum()]]).astype(np.int64),
            np.concatenate(keys))


def _parcels(lang: str, words: list[bytes]) -> pa.RecordBatch:
    phrases, counts, keys = _graph_counts(words)
    parcel = (keys % np.uint64(PARCELS)).astype(np.int32)
    order = np.argsort(parcel, kind="stable")
    parcel = parcel[order]
    starts = np.flatnonzero(np.append(True, parcel[1:] != parcel[:-1]))
    lengths = np.diff(np.append(starts, len(parcel)))
    offsets = pa.array(np.append(starts, len(parcel)).astype(np.int32))
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, phrases.take(pa.array(order))), b"\n")
    return pa.RecordBatch.from_arrays(
        [pa.array(parcel[starts]), pa.array([lang] * len(starts)), joined.cast(pa.string()), list_array(counts[order], lengths)],
        ["parcel", "lang", "phrases", "counts"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = held.setdefault(lang, [])
            before = len(words)
            for piece in _PIECE_END.split(text.as_buffer().to_pybytes().lower()):
                found = piece.split()
                if found:
                    words += found
                    words += (b"", b"")
            size += len(words) - before
            if size >= WORDS:
                yield from (_parcels(k, w) for k, w in held.items() if w)
                held, size = {}, 0
    yield from (_parcels(k, w) for k, w in held.items() if w)


def phrase_counts(docs: DataFrame, least: int = 10) -> DataFrame:
    """lang, phrase and f: how often each phrase of one to three words occurs, if at least `least` times.

    `docs` has text and lang; NULL texts are empty and a NULL lang is `und`. A-Z
    are lower-cased. Phrases do not reach over the marks `.,;:!?` or line ends,
    and words are parted by spaces and tabs. The empty phrase counts all words of a lang.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    parcels = texts.mapInArrow(_counted, "parcel int, lang string, phrases string, counts array<long>")
    entries = parcels.repartition("parcel").select(
        "parcel", "lang", F.inline(F.arrays_zip(F.split("phrases", "\n").alias("phrase"), F.col("counts").alias("n"))))
    return (entries.toDF("parcel", "lang", "phrase", "n").groupBy("parcel", "lang", "phrase").agg(F.sum("n").alias("f"))
            .where((F.col("f") >= least) | (F.col("phrase") == "")).select("lang", "phrase", "f"))


def _words(phrase: str, start: int, count: int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, count), " ")


def _nodes_and_edges(counts: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Phrases of two words with the weights of their heaviest edges in and out, and phrases of three with both their nodes."""
    size = F.size(F.split("phrase", " "))
    edges = scratch.save(counts.where(size == 3).select(
        "lang", "phrase", "f", _words("phrase", 1, 2).alias("start"), _words("phrase", 2, 2).alias("end")))
    into = edges.groupBy("lang", F.col("end").alias("phrase")).agg(F.max("f").alias("into"))
    out = edges.groupBy("lang", F.col("start").alias("phrase")).agg(F.max("f").alias("out"))
    nodes = scratch.save(counts.where(size == 2).join(into, ["lang", "phrase"], "left").join(out, ["lang", "phrase"], "left"))
    return nodes, edges


def compact_paths(nodes: DataFrame, edges: DataFrame, scratch: Scratch) -> DataFrame:
    """lang, words and f of the longest paths whose edges only ever occur one after the other.

    Two edges are joined where all that enters their common node by the first
    leaves it by the second. Each edge then learns its path's first edge by
    looking twice as far back in every step. A path lies whole within every piece of text
    that it comes from, so it is never longer than one of them.
    """
    inner = nodes.where("f = into and f = out").select("lang", F.col("phrase").alias("node"), "f")
    before = edges.select("lang", F.col("end").alias("node"), "f", F.col("phrase").alias("earlier"))
    after = edges.select("lang", F.col("start").alias("node"), "f", "phrase")
    links = inner.join(before, ["lang", "node", "f"]).join(after, ["lang", "node", "f"]).select("lang", "phrase", "earlier")
    far = F.when(F.col("earlier").isNull(), 0).otherwise(1)
    now = scratch.save(edges.join(links, ["lang", "phrase"], "left").select(
        "lang", "phrase", "f", F.coalesce("earlier", "phrase").alias("head"), far.alias("steps")))
    while True:
        there = now.select("lang", F.col("phrase").alias("head"), F.col("head").alias("next"), F.col("steps").alias("more"))
        if now.where("steps > 0").join(there.where("more > 0"), ["lang", "head"], "left_semi").isEmpty():
            break
        stepped = scratch.save(now.join(there, ["lang", "head"]).select(
            "lang", "phrase", "f", F.col("next").alias("head"), (F.col("steps") + F.col("more")).alias("steps")))
        scratch.discard(now)
        now = stepped
    last = F.sort_array(F.collect_list(F.struct("steps", F.substring_index("phrase", " ", -1).alias("word"))))
    return now.groupBy("lang", "head").agg(F.first("f").alias("f"), last.alias("last")).select(
        "lang", F.concat(F.split(_words("head", 1, 2), " "), F.col("last.word")).alias("words"), "f")


def _cut(place: int, left: str, right: str) -> Column:
    """The score of `a` cut after `place` words, then the place and the counts of both parts, for comparison in this order."""
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)"), wide(left) * wide(right))
    return F.struct(score.cast("long").alias("score"), F.lit(place).alias("place"), F.col(left).alias("l"), F.col(right).alias("r"))


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n and score: the `top` phrases of each lang whose words belong together most.

    Candidates are the phrases of two or three words that occur at least `least`
    times (a). Cut in two parts that occur l and r times, a phrase scores
    floor(1,000,000 a a / (l r)), and its lowest-scoring cut counts. A candidate of
    two words is left out if a longer one with at least half its count holds it.
    Ties go to the more frequent phrase, then by its bytes. n counts all words
    of the lang. See `phrase_counts` for words and odd rows; other columns of
    `docs` are ignored, and each of several equal rows counts.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    counts = scratch.save(phrase_counts(docs, least))
    nodes, edges = _nodes_and_edges(counts, scratch)
    paths = compact_paths(nodes, edges, scratch)
    single = counts.where(~F.col("phrase").contains(" ") & (F.col("phrase") != ""))
    count_of = lambda table, key, name: table.select("lang", F.col("phrase").alias(key), F.col("f").alias(name))

    ends = paths.withColumns({"first": F.array_join(F.slice("words", 1, 2), " "), "last": F.array_join(F.slice("words", -2, 2), " ")})
    ends = ends.join(count_of(nodes, "first", "first_f"), ["lang", "first"]).join(count_of(nodes, "last", "last_f"), ["lang", "last"])
    along = ends.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 2)).alias("at"))
    threes = along.select(
        "lang", F.array_join(F.slice("words", F.col("at"), 3), " ").alias("phrase"), F.col("f").alias("a"),
        F.when(F.col("at") == 1, F.col("first_f")).otherwise(F.col("f")).alias("front"),
        F.when(F.col("at") == F.size("words") - 2, F.col("last_f")).otherwise(F.col("f")).alias("back"))
    twos = nodes.where("2 * greatest(coalesce(into, 0), coalesce(out, 0)) < f").select("lang", "phrase", F.col("f").alias("a"))
    candidates = twos.unionByName(threes, allowMissingColumns=True).withColumns(
        {"head": F.substring_index("phrase", " ", 1), "tail": F.substring_index("phrase", " ", -1)})
    cuts = candidates.join(count_of(single, "head", "head_f"), ["lang", "head"]).join(count_of(single, "tail", "tail_f"), ["lang", "tail"])
    best = F.when(F.col("front").isNull(), _cut(1, "head_f", "tail_f")).otherwise(
        F.least(_cut(1, "head_f", "back"), _cut(2, "front", "tail_f")))
    scored = cuts.select("lang", "phrase", "a", best.alias("best")).select("lang", "phrase", "a", "best.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in all documents."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
