"""Shared preparation of embedding tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame) -> DataFrame:
    """(id, vector) of the rows of `rows` (vec_id, embedding) whose vectors can be compared.

    Left out are vectors that are NULL, zero or hold a NULL, infinite or NaN
    component, and rows without vec_id. Vectors of different lengths can only be
    compared with others of their own length.
    """
    vector = F.col("embedding").cast("array<double>")
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(
        vector, lambda x: x != 0)
    return rows.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>").alias("vector"),
                       fit.alias("fit")).where("fit and id is not null").drop("fit")


def distinct_vectors(vectors: DataFrame, members: int) -> DataFrame:
    """(id, vector, copies, members) per distinct vector: its smallest id, its row count and its first `members` ids.

    Rows of one vector are first cut down in 64 separate groups, so a vector
    that many rows share is never gathered whole.
    """
    part = F.pmod(F.xxhash64("id"), F.lit(64))
    ranked = vectors.withColumn("part", part)
    order = Window.partitionBy("vector", "part").orderBy("id")
    few = ranked.withColumn("r", F.row_number().over(order)).withColumn(
        "n", F.count("*").over(Window.partitionBy("vector", "part"))).where(F.col("r") <= members)
    return few.groupBy("vector").agg(
        F.min("id").alias("id"), F.sum(F.when(F.col("r") == 1, F.col("n"))).alias("copies"),
        F.slice(F.array_sort(F.collect_list("id")), 1, members).alias("members"))


def equally_long(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch by the length of their `vector`."""
    lengths = pc.list_value_length(batch.column("vector"))
    for length in lengths.unique():
        yield batch.filter(pc.equal(lengths, length))


def rows_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long lists of numbers as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 1)
