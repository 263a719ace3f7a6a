"""Near-duplicate documents by MinHash with banding, confirmed on the full shingle sets.

Equal shingle sets are first reduced to one representative each. Universal
hash minima of a representative's shingles form its signature; bands of four
minima put it into buckets. Each bucket is first compared with its smallest
id only, which joins most of a group of copies with few comparisons. Members
that stay apart after that are compared with every member of another
component in the same bucket, block by block, so no group is expanded into
pairs and no link is dropped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.arrow import fixed_binary, groups, list_array, matrix
from lendspark.llm.components import connected_components
from lendspark.llm.scratch import Scratch
from lendspark.llm.words import mix, shingle_sets, text_buffers
from lendspark.sources.tables import read_table

MINIMA = 512
BAND_ROWS = 4
BANDS = 24  # a pair of similarity 0.8 shares no band once in 300,000 times
BLOCK = 1000
_rng = np.random.default_rng(4_096)
_FACTORS = _rng.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, MINIMA, dtype=np.uint32)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Minima of the universal hashes over each non-empty set, one row per set."""
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.concatenate(sets)
    values = (values ^ (values >> np.uint64(32))).astype(np.uint32)
    found = np.empty((MINIMA, len(sets)), np.uint32)
    hashed = np.empty_like(values)
    for k in range(MINIMA):
        np.multiply(values, _FACTORS[k], out=hashed)
        hashed += _SHIFTS[k]
        hashed ^= hashed >> np.uint32(15)
        found[k] = np.minimum.reduceat(hashed, starts)
    return found.T


def band_keys(minima: np.ndarray) -> np.ndarray:
    """Bucket keys of each signature, one column per band."""
    bands = minima[:, :BANDS * BAND_ROWS].astype(np.uint64).reshape(len(minima), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for r in range(BAND_ROWS):
        keys = mix(keys ^ bands[:, :, r]) + np.uint64(r)
    return keys.view(np.int64)


def _sketch(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                sets = list(shingle_sets(*text_buffers(batch.column(1)), shingle_words))
                counts = np.array([len(s) for s in sets], np.int64)
                full = np.flatnonzero(counts)
                minima = signatures([sets[i] for i in full]) if len(full) else np.zeros((0, MINIMA), np.uint32)
                keys = band_keys(minima)
                sketch = fixed_binary(minima.astype(np.uint8))
                where = np.full(len(sets), -1)
                where[full] = np.arange(len(full))
                taken = pa.array(where, mask=where < 0)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(2), pa.array(counts),
                    pa.array([hashlib.md5(s.tobytes(), usedforsecurity=False).digest() for s in sets], pa.binary()),
                    list_array(keys.ravel(), np.full(len(keys), BANDS)).take(taken), sketch.take(taken),
                ], ["id", "text_key", "n_shingles", "set_key", "bands", "sketch"])
    return run


def _sets(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                sets = list(shingle_sets(*text_buffers(batch.column(1)), shingle_words))
                values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), list_array(values.view(np.int64), np.array([len(s) for s in sets], np.int64))],
                    ["id", "shingles"])
    return run


def _floor(similarity: float) -> float:
    """Share of equal minima that a pair of this similarity falls short of once in about 300,000 times."""
    return similarity - 4.8 * (similarity * (1 - similarity) / MINIMA) ** 0.5


def _alike(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (matrix(batch.column(c), np.uint8, MINIMA) for c in (2, 3))
            near = (a == b).mean(axis=1) >= least
            yield batch.select([0, 1]).filter(pa.array(near))
    return run


def _across(least: float):
    """Pairs of one bucket from different components whose signatures agree, each in its first shared band only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, ["bucket", "i", "j"]):
            ids, parts, block = (group[c].to_numpy() for c in ("id", "component", "block"))
            sketch = matrix(group["sketch"].combine_chunks(), np.uint8, MINIMA)
            bands = np.array(group["bands"].to_pylist(), np.int64)
            bucket, split = group["bucket"][0].as_py(), group["i"][0].as_py() != group["j"][0].as_py()
            names, sizes = np.unique(parts, return_counts=True)
            rest = parts != names[sizes.argmax()]
            found = []
            for x in np.flatnonzero(rest):
                other = (parts != parts[x]) & (~rest | (np.arange(len(ids)) > x))
                if split:
                    other &= block != block[x]
                other = np.flatnonzero(other)
                other = other[(sketch[other] == sketch[x]).mean(axis=1) >= least]
                if len(other):
                    same = bands[other] == bands[x]
                    other = other[bands[x][same.argmax(axis=1)] == bucket]
                    found.append(np.stack([np.minimum(ids[other], ids[x]), np.maximum(ids[other], ids[x])]))
            if found:
                u, v = np.concatenate(found, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs whose shingle sets share at least `similarity` of their union."""
    percent = round(100 * similarity)
    a = sets.select(F.col("id").alias("u"), F.col("shingles").alias("a"))
    b = sets.select(F.col("id").alias("v"), F.col("shingles").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    return (pairs.join(b, "v").join(a, "u")
            .select("u", "v", both.alias("both"), (F.size("a") + F.size("b") - both).alias("either"))
            .where(F.col("both") * 100 >= F.col("either") * percent).select("u", "v"))


def _compared(docs: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """As `near_duplicates`, with `text_key`, the xxhash64 of each row's text."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    sketched = scratch.save(texts.mapInArrow(
        _sketch(shingle_words), "id long, text_key long, n_shingles long, set_key binary, bands array<long>, sketch binary"))
    linkable = sketched.where("id is not null and n_shingles > 0")
    classes = linkable.groupBy("set_key").agg(F.min("id").alias("rep"), F.min_by("bands", "id").alias("bands"))
    shared_ids = classes.groupBy("rep").agg(F.count("*").alias("texts")).where("texts > 1")
    buckets = classes.join(shared_ids, "rep", "left_anti").select("rep", F.explode("bands").alias("bucket"))
    hubs = buckets.groupBy("bucket").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    shared = scratch.save(buckets.join(hubs, "bucket").select("bucket", F.col("rep").alias("id"), "hub", "n"))
    involved = scratch.save(shared.select("id").distinct())  # written, so that Spark knows its size before joining texts
    sets = scratch.save(texts.join(involved, "id").mapInArrow(_sets(shingle_words), "id long, shingles array<long>"))
    sketches = scratch.save(linkable.join(involved, "id").select("id", "bands", "sketch"))

    least = _floor(similarity)
    u = sketches.select(F.col("id").alias("u"), F.col("sketch").alias("a"))
    v = sketches.select(F.col("id").alias("v"), F.col("sketch").alias("b"))
    stars = shared.where("id != hub").select(F.col("hub").alias("u"), F.col("id").alias("v")).distinct()
    stars = stars.join(v, "v").join(u, "u").select("u", "v", "a", "b").mapInArrow(_alike(least), "u long, v long")
    links = scratch.save(_confirmed(stars, sets, similarity))
    first = scratch.save(connected_components(links, scratch))

    members = shared.join(first, "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = (members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"))
             .where("least < most").select("bucket"))
    blocks = F.ceil(F.col("n") / BLOCK)
    open_members = (members.join(split, "bucket").join(sketches, "id")
                    .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
                    .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
                    .select("bucket", "id", "component", "block", "bands", "sketch",
                            F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))
    pairs = (open_members.repartition("bucket", "i", "j").sortWithinPartitions("bucket", "i", "j")
             .mapInArrow(_across(least), "u long, v long").distinct())
    more = _confirmed(pairs, sets, similarity)
    found = scratch.save(connected_components(
        more.unionByName(first.select(F.col("id").alias("u"), F.col("component").alias("v"))), scratch))

    reps = classes.select("set_key", "rep").join(found.withColumnRenamed("id", "rep"), "rep", "left").select(
        "set_key", F.coalesce("component", "rep").alias("component"))
    rows = sketched.select("id", "text_key", "n_shingles", F.when(F.col("id").isNotNull() & (F.col("n_shingles") > 0),
                                                      F.col("set_key")).alias("set_key"))
    component = F.coalesce("component", "id")
    return scratch.keep_only(rows.join(reps, "set_key", "left").select(
        F.col("id").alias("doc_id"), "text_key", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of `docs` (columns doc_id and text).

    Words are lower-cased in A to Z. Documents whose sets of word shingles
    have a Jaccard similarity of at least `similarity` are linked;
    component_id is the smallest doc_id reachable by links, and kept marks the
    document of that id. Texts that are NULL, empty or blank have no shingles
    and are linked with nothing; a text shorter than a shingle is one shingle.
    A row without doc_id is linked with nothing, has a NULL component_id and is
    kept. Texts that share a doc_id but not their shingles are each compared with
    equal shingle sets only. Other columns are ignored.
    """
    return _compared(docs, shingle_words, similarity).drop("text_key")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """`docs` with one row of each group of near-duplicates, in its own columns.

    Of rows that repeat a doc_id and text one stays, whatever their other columns hold. Rows without doc_id all stay.
    """
    rows = _compared(docs, shingle_words, similarity).where("doc_id is not null").groupBy("doc_id", "text_key").agg(
        F.min("kept").alias("kept"), F.count("*").alias("copies"))
    among = lambda some: (docs["doc_id"] == some["doc_id"]) & (F.xxhash64(docs["text"].cast("string")) == some["text_key"])
    # Written, so that Spark knows how small they are before it decides whether to shuffle the texts.
    gone = Scratch(docs.sparkSession, "dropped-duplicates").save(rows.where("not kept or copies > 1"))
    repeated = gone.where("kept")
    if repeated.isEmpty():
        return docs.join(gone, among(gone), "left_anti")
    once = docs.join(repeated, among(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(gone, among(gone), "left_anti").unionByName(once)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4)
