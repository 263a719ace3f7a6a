"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations are learned that bring vectors close to the corners of a cube, and the
signs of the rotated components are their binary codes. Each table holds the
vectors by another piece of the code. Where vectors share a piece, short codes
are compared first; only vectors with a close code are fetched and compared by
cosine, in blocks, so only counts and one link per vector leave a task. Pieces,
tables and the Hamming radius follow from the cosine, so that a pair at the
threshold is missed equally rarely in tables of any size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.llm.arrow import fixed_binary, groups, list_array, matrix
from lendspark.llm.components import connected_components
from lendspark.llm.scratch import Scratch
from lendspark.llm.vectors import distinct_vectors, equally_long, rows_of, usable_vectors
from lendspark.sources.tables import read_table

MISSED = 1e-4  # chance that a pair exactly at the threshold meets in no table
BUCKET = 500  # vectors per bucket if they are spread evenly
BLOCK = 1000
CODE = 128  # bits of the short code that is compared before the vectors are
SAMPLE = 20_000  # vectors that the rotations are learned from; all are compared
STEPS = 20
_TRIALS = 100_000  # made pairs at the threshold that the tables are tried on
_seed = 11
_KEYS = ["length", "index", "bucket", "i", "j"]


def table_shape(count: int, cosine: float) -> tuple[int, int]:
    """Bits per table and number of tables for `count` vectors, if bits differ independently."""
    planes = max(0, math.ceil(math.log2(max(count, 1) / BUCKET)))
    meet = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, 1 if meet == 1 else math.ceil(math.log(MISSED) / math.log1p(-meet))


def learned_rotation(vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A rotation after which unit vectors lie close to their own signs.

    The origin stays where it is: codes of centred vectors would no longer follow the cosine.
    """
    rotation = np.linalg.qr(rng.standard_normal((vectors.shape[1],) * 2))[0]
    for _ in range(STEPS):
        signs = np.where(vectors @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(vectors.T @ signs)
        rotation = left @ right
    return rotation


def _pairs_at(cosine: float, vectors: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors and partners at exactly this cosine, half of them towards other vectors, half in any direction."""
    x = vectors[rng.integers(len(vectors), size=_TRIALS)]
    aside = rng.standard_normal(x.shape)
    aside[::2] = vectors[rng.integers(len(vectors), size=len(aside[::2]))]
    aside -= (aside * x).sum(axis=1, keepdims=True) * x
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    return x, cosine * x + math.sqrt(1 - cosine ** 2) * aside


class Codes:
    """Directions whose sides give the bits of a code, per vector length, and what follows from them."""

    def __init__(self, sample: list[np.ndarray], planes: int, tables: int, cosine: float):
        self.planes, self.tables = planes, tables
        self.directions: dict[int, np.ndarray] = {}
        self.radius: dict[int, int] = {}
        rng = np.random.default_rng(_seed)
        for length in sorted({len(v) for v in sample}):
            vectors = np.stack([v for v in sample if len(v) == length]).astype(np.float64)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            rotations = -(-max(CODE, planes * tables) // length)
            self.directions[length] = np.hstack([learned_rotation(vectors, rng) for _ in range(rotations)])
            self._try(length, *_pairs_at(cosine, vectors, rng))

    def of(self, length: int) -> np.ndarray:
        """Learned directions, then random ones as far as the tables need more."""
        known = self.directions.get(length, np.zeros((length, 0)))
        lacking = max(CODE, self.planes * self.tables) - known.shape[1]
        more = np.random.default_rng(_seed).standard_normal((max(lacking, 0), length)).T
        return np.hstack([known, more])

    def _try(self, length: int, x: np.ndarray, y: np.ndarray) -> None:
        """Set the radius, and add tables until hardly a pair meets in none."""
        differ = lambda some: (x @ some >= 0) != (y @ some >= 0)
        self.radius[length] = int(differ(self.of(length)[:, :CODE]).sum(axis=1).max()) + 1
        table = 0
        missed = len(x)
        while self.planes and (table < self.tables or missed > MISSED * _TRIALS):
            self.tables = max(self.tables, table + 1)
            apart = differ(self.of(length)[:, table * self.planes:(table + 1) * self.planes]).any(axis=1)
            x, y = x[apart], y[apart]
            missed, table = len(x), table + 1


def _hashed(codes: Codes):
    """Adds `code`, the short code of each vector, and `buckets`, its bucket in every table."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in equally_long(whole)):
            vectors = rows_of(batch.column("vector")).astype(np.float64)
            sides = vectors @ codes.of(vectors.shape[1]) >= 0
            pieces = sides[:, :codes.tables * codes.planes].reshape(len(vectors), codes.tables, codes.planes)
            buckets = pieces @ (1 << np.arange(codes.planes, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, fixed_binary(np.packbits(sides[:, :CODE], axis=1)),
                 list_array(buckets.ravel(), np.full(len(vectors), codes.tables))],
                [*batch.schema.names, "code", "buckets"])
    return run


def _close(radius: dict[int, int]):
    """The rows whose code lies within the radius of another one's in the same two blocks of a bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, _KEYS):
            length, i, j = (group[c][0].as_py() for c in ("length", "i", "j"))
            ids, block = group["id"].to_numpy(), group["block"].to_numpy()
            signs = np.unpackbits(matrix(group["code"], np.uint8, CODE // 8), axis=1) * np.float32(2) - 1
            a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
            near = signs[a] @ signs[b].T >= CODE - 2 * radius.get(length, CODE)
            near &= ids[a][:, None] != ids[b]
            some = np.union1d(a[near.any(axis=1)], b[near.any(axis=0)])
            if len(some):
                yield from group.select([*_KEYS, "id", "block"]).take(some).combine_chunks().to_batches()
    return run


def _linked(cosine: float):
    """(id, links, least): linked rows of other vectors, counted once over all tables, and a link towards the smallest id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches, _KEYS):
            i, j, table = (group[c][0].as_py() for c in ("i", "j", "index"))
            ids, copies, block = (group[c].to_numpy() for c in ("id", "copies", "block"))
            vectors = rows_of(group["vector"]).astype(np.float64)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            a, b = np.flatnonzero(block == i), np.flatnonzero(block == j)
            x, y = np.nonzero((vectors[a] @ vectors[b].T >= cosine) & (ids[a][:, None] != ids[b]))
            x, y = a[x], b[y]
            buckets = rows_of(group["buckets"])
            for earlier in range(table):
                fresh = buckets[x, earlier] != buckets[y, earlier]
                x, y = x[fresh], y[fresh]
            if not len(x):
                continue
            links = np.bincount(x, copies[y], len(ids)).astype(np.int64)
            if i != j:
                links += np.bincount(y, copies[x], len(ids)).astype(np.int64)
            least, before = ids.copy(), None
            while before is None or (least != before).any():
                before = least.copy()
                np.minimum.at(least, x, before[y])
                np.minimum.at(least, y, before[x])
            some = np.union1d(x, y)
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some]), pa.array(least[some])],
                                             ["id", "links", "least"])
    return run


def similar_vectors(rows: DataFrame, cosine: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `rows` (columns vec_id and embedding, others ignored).

    Vectors with a cosine of at least `cosine` are linked; n_links counts the
    other rows a vector is linked with, component_id is the smallest vec_id it can
    reach, and kept marks the row of that id. A pair exactly at the threshold is
    missed with a chance of `MISSED`, whatever the number of rows, and closer pairs
    more rarely. Vectors that cannot be compared (see `usable_vectors`) are linked
    with nothing; a row without vec_id is kept.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark, "similar-vectors")
    valid = usable_vectors(rows)
    classes = scratch.save(distinct_vectors(valid, 1).select("id", "vector", "copies"))
    planes, tables = table_shape(classes.count(), cosine)
    sample = classes.select("vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()["vector"]
    codes = Codes([v.values.to_numpy() for v in sample], planes, tables, cosine)
    hashed = scratch.save(classes.mapInArrow(
        _hashed(codes), "id long, vector array<float>, copies long, code binary, buckets array<long>"))
    entries = hashed.select("id", "code", F.size("vector").alias("length"), F.posexplode("buckets").alias("index", "bucket"))
    large = entries.groupBy("length", "index", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    members = (entries.join(large, ["length", "index", "bucket"], "left")
               .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
               .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))
    close = scratch.save(members.select(*_KEYS, "id", "code", "block").repartition(*_KEYS).sortWithinPartitions(*_KEYS)
                         .mapInArrow(_close(codes.radius), "length int, index int, bucket long, i long, j long, id long, block long"))
    links = scratch.save(close.join(hashed.select("id", "vector", "copies", "buckets"), "id")
                         .repartition(*_KEYS).sortWithinPartitions(*_KEYS)
                         .mapInArrow(_linked(cosine), "id long, links long, least long"))
    joined = connected_components(links.select(F.col("id").alias("u"), F.col("least").alias("v")).distinct(), scratch)
    counted = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = (classes.join(counted, "id", "left").join(joined, "id", "left")
             .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    of_rows = valid.join(found, "vector").select("id", "n_links", "component_id").distinct()
    component = F.coalesce("component_id", "vec_id")
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"))
            .join(of_rows.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
