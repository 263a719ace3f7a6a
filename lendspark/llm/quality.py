"""Text quality by nearest-neighbour voting among labelled documents in a latent-semantic space.

Texts become weighted counts of hashed byte trigrams, and a truncated singular
value decomposition of a labelled sample gives the latent space. The sample's
vectors and labels are broadcast; every document is compared with all of them
in blocks and takes the similarity-weighted vote of the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.llm.arrow import fixed_binary, matrix
from lendspark.llm.words import Words, slices, text_buffers
from lendspark.sources.tables import read_table

BUCKETS = 4096
REPEAT_WEIGHT = 50
DIMENSIONS = 64
NEIGHBOURS = 15
SAMPLE_ROWS = 4000  # labelled documents that are fitted on and broadcast, half of each label if there are enough


def trigram_counts(column: pa.Array) -> Iterator[np.ndarray]:
    """Hashed byte-trigram counts of blocks of texts, one row per text.

    The first column instead counts words that repeat the word before them, which trigrams cannot tell.
    """
    data, offsets = text_buffers(column)
    for a, b in slices(offsets):
        raw = data[offsets[a]:offsets[b]].astype(np.uint32)
        bounds = offsets[a:b + 1] - offsets[a]
        doc = np.repeat(np.arange(b - a), np.diff(bounds))
        code = (raw[:-2] | raw[1:-1] << np.uint32(8) | raw[2:] << np.uint32(16)) * np.uint32(0x9E3779B1) >> np.uint32(20)
        inside = doc[:-2] == doc[2:]
        words = Words(data, offsets[a:b + 1])
        same = np.append(0, np.cumsum(np.append(False, words.hash[1:] == words.hash[:-1])))
        repeats = same[words.first[1:]] - same[np.minimum(words.first[:-1] + 1, words.first[1:])]
        for c in range(0, b - a, 512):
            rows = slice(*np.searchsorted(doc[:-2], [c, c + 512]))
            n = min(512, b - a - c)
            cell = ((doc[:-2][rows] - c) * BUCKETS + code[rows])[inside[rows]]
            counts = np.bincount(cell, minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)
            counts[:, 0] = REPEAT_WEIGHT * repeats[c:c + n]
            yield counts


class NeighbourVote:
    """A latent space with labelled vectors in it."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, seed: int = 0):
        self.weights = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        rows = self._weighted(counts)
        # Randomised subspace iteration for the leading right singular vectors.
        basis = np.random.default_rng(seed).standard_normal((BUCKETS, DIMENSIONS + 16)).astype(np.float32)
        for _ in range(4):
            basis = np.linalg.qr(rows.T @ (rows @ basis))[0]
        right = np.linalg.svd(rows @ basis, full_matrices=False)[2][:DIMENSIONS]
        self.axes = (basis @ right.T).astype(np.float32)
        self.vectors = self._unit(rows @ self.axes)
        self.labels = labels.astype(np.float32)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        rows = np.sqrt(counts)
        rows *= self.weights
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
        return rows

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled vectors, weighted by cosine; 0 for texts under three bytes."""
        near = self._unit(self._weighted(counts) @ self.axes) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 0) ** 4
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[best]).sum(axis=1) / np.maximum(total, 1e-30), 0.0)


def _counts_of(column: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for counts in trigram_counts(batch.column(column)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(counts)), fixed_binary(counts)], ["label", "counts"])
                start += len(counts)
    return run


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> NeighbourVote | None:
    """Fit on at most `sample_rows` labelled documents, chosen by a hash of their ids; None if there are none.

    `labels` has doc_id and quality (1 good, 0 bad); rows with a NULL in either are ignored.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
    chosen = [known.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2)
              for label in (0, 1)]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = (texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("label", "text")
              .mapInArrow(_counts_of(1), "label int, counts binary")).toArrow()
    if not sample.num_rows:
        return None
    labels_of_rows = sample["label"].to_numpy()
    counts, start = np.empty((sample.num_rows, BUCKETS), np.float32), 0
    for chunk in sample["counts"].chunks:  # copied piece by piece, to hold the sample in memory no more than twice
        counts[start:start + len(chunk)] = matrix(chunk, np.float32, BUCKETS)
        start += len(chunk)
    del sample, chunk
    return NeighbourVote(counts, labels_of_rows)


def quality_scores(docs: DataFrame, model: NeighbourVote | None) -> DataFrame:
    """`docs` with `score` (0 to 1, higher is better) and `predicted` (1 from a score of 0.5) for every row.

    NULL and empty texts, and those under three bytes, score 0. Without a model
    every text scores 0.5. Columns of those names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("score", "predicted")]
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text_at = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.full(batch.num_rows, 0.5)] if shared.value is None else [
                shared.value.score(counts) for counts in trigram_counts(batch.column(text_at))]
            score = np.clip(np.concatenate(found or [np.zeros(0)]), 0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"])

    rows = docs.select(*columns)
    schema = T.StructType([*rows.schema.fields, T.StructField("score", T.DoubleType()),
                           T.StructField("predicted", T.IntegerType())])
    return rows.mapInArrow(run, schema)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` that a classifier fitted on its labelled documents accepts, in their own columns."""
    rest = F.struct(*[F.col(c) for c in docs.columns if c != "text"]).alias("rest")
    scored = quality_scores(docs.select(F.col("text").cast("string").alias("text"), rest), fit_quality(docs, labels))
    return scored.where("predicted = 1").select(
        *[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents, learned without the third of the labels that is held out for measuring it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
