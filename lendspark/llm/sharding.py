"""Shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie together. A
size-weighted sample of that order gives the quantiles that split it into many
ranges of similar size. Exact positions are counted within each range, and the
shard boundaries are then placed by exact totals, which subdivides every range
that holds too much, however many rows share one text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.llm.scratch import Scratch
from lendspark.sources.tables import read_table

ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 20
# A group of equal texts stays whole if it is at most this share of a shard.
WHOLE_GROUP_SHARE = 0.01
# The low bits of a place tell apart the documents of one text.
_TEXT_BITS = ~0xFFFFFF


def _above(column: str, bounds: np.ndarray) -> Column:
    """How many of the sorted bounds are at most the value of the column."""
    @F.pandas_udf("int")
    def count(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, values.to_numpy(), side="right").astype(np.int32))
    return count(column)


def splitters(rows: DataFrame, total: int, ranges: int) -> np.ndarray:
    """Boundaries of `ranges` ranges of similar size, from a sample that takes rows in proportion to their size."""
    step = max(total / (ranges * SAMPLES_PER_RANGE), 1.0)
    draw = F.pmod(F.xxhash64("doc_id", "place", F.lit(1)), F.lit(1 << 40)) / float(1 << 40)
    sample = rows.where(draw * step < F.col("size")).select(
        "place", F.greatest(F.col("size"), F.lit(step)).alias("weight")).toPandas().sort_values("place")
    passed = sample["weight"].cumsum().to_numpy()
    wanted = passed[-1] * np.arange(1, ranges) / ranges if len(passed) else []
    return np.unique(sample["place"].to_numpy()[np.searchsorted(passed, wanted)])


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of `docs` (columns doc_id and text, others ignored).

    A document's size is the length of its text in UTF-8 bytes plus one; NULL
    texts count as empty. Shards (from 0) differ in size by little more than
    the largest document or a hundredth of a shard. Equal texts share a shard
    unless there are so many of them that they must be divided. Slots number the
    rows of a shard from 0 without gaps. Repeated rows are placed one by one.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "shards")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = F.xxhash64(text).bitwiseAND(_TEXT_BITS).bitwiseOR(F.xxhash64("doc_id").bitwiseAND(~_TEXT_BITS))
    rows = scratch.save(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), place.alias("place")))
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    bounds = splitters(rows, total, max(8 * shards, -(-count // ROWS_PER_RANGE)))

    order = Window.partitionBy("range").orderBy("place", "doc_id", "text_crc32")
    ranged = scratch.save(rows.withColumn("range", _above("place", bounds)).select(
        "*", F.row_number().over(order).alias("row"),
        F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("upto")))
    totals = ranged.groupBy("range").agg(F.max("row").alias("rows"), F.max("upto").alias("bytes")).toPandas()
    totals = totals.sort_values("range")
    totals["rows_before"] = totals["rows"].cumsum() - totals["rows"]
    totals["bytes_before"] = totals["bytes"].cumsum() - totals["bytes"]
    before = spark.createDataFrame(totals[["range", "rows_before", "bytes_before"]].astype("int64").to_dict("records"),
                                   "range int, rows_before long, bytes_before long")
    placed = scratch.save(ranged.join(F.broadcast(before), "range").select(
        "doc_id", "size", "text_crc32", F.col("place").bitwiseAND(_TEXT_BITS).alias("text_place"),
        (F.col("rows_before") + F.col("row") - 1).alias("index"),
        (F.col("bytes_before") + F.col("upto") - F.col("size")).alias("begin")))

    ideal = np.array([total * k // shards for k in range(1, shards)], np.int64)
    ends = placed.withColumn("end", F.col("begin") + F.col("size"))
    crossed = ends.where(_above("begin", ideal) != _above("end", ideal)).select("text_place").distinct()
    groups = ends.join(F.broadcast(crossed), "text_place").groupBy("text_place").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end")).toPandas()
    cuts = ideal.copy()
    for begin, end in zip(groups["begin"], groups["end"]):
        if end - begin <= WHOLE_GROUP_SHARE * total / shards:
            inside = (cuts > begin) & (cuts < end)
            cuts[inside] = np.where(cuts[inside] - begin < end - cuts[inside], begin, end)
    sharded = placed.withColumn("shard", _above("begin", cuts))
    first = {r.shard: r.first for r in sharded.groupBy("shard").agg(F.min("index").alias("first")).collect()}
    firsts = F.array(*[F.lit(first.get(s, 0)).cast("long") for s in range(shards)])
    return sharded.select("doc_id", "size", "text_crc32", "shard",
                          (F.col("index") - F.get(firsts, F.col("shard"))).alias("slot"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    return shard_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
