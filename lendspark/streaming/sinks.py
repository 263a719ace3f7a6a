"""Run-to-completion triggers and an idempotent keyed changelog sink.

File sinks only append. Aggregations in update mode and keyed upserts need a
sink that can change a row; `ChangelogSink` writes each micro-batch's rows to
its own folder `batch_id=N` (overwritten on a replay of the same batch, so a
restart is idempotent), and readers resolve the current row per key as the
one from the highest batch (or by an explicit recency order).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.utils import AnalysisException


def drain(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source limits allow, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, not in executor memory."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


class ChangelogSink:
    """foreachBatch target: write each micro-batch to `<path>/batch_id=<id>`.

    With `compact_every` (and the `keys` and `order` the table resolves by),
    every that many batches the sink writes the resolved current rows of all
    batches so far to a new folder and then records it in `<path>/_snapshots`.
    Readers start from the latest recorded snapshot, so a read costs one snapshot
    plus the batches after it. No folder that readers may use is written again
    but that of a replayed batch, whose rows stay the same.
    """

    def __init__(self, path: str, transform=None, keys: list[str] | None = None,
                 order: Column | None = None, compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.transform = transform
        self.keys = keys
        self.order = order
        self.compact_every = compact_every

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        out = self.transform(batch) if self.transform else batch
        out.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        if self.compact_every and self.keys and batch_id > 0 and batch_id % self.compact_every == 0:
            spark = batch.sparkSession
            folder = f"_snapshot-{batch_id}-{uuid.uuid4().hex[:12]}"
            read_changelog(spark, self.path, self.keys, self.order, upto=batch_id).write.parquet(f"{self.path}/{folder}")
            spark.createDataFrame([(batch_id, folder)], "snapshot bigint, folder string").write.mode("append").parquet(
                f"{self.path}/_snapshots")


def _latest_snapshot(spark: SparkSession, path: str, before: int | None = None) -> Row | None:
    try:
        snaps = spark.read.parquet(f"{path}/_snapshots")
    except AnalysisException:
        return None
    if before is not None:
        snaps = snaps.where(F.col("snapshot") < before)
    return snaps.orderBy(F.desc("snapshot"), "folder").first()


def read_changelog(spark: SparkSession, path: str, keys: list[str], order: Column | None = None,
                   upto: int | None = None) -> DataFrame:
    """Current row per key: the one with the greatest `order` (default: the latest batch).

    Reads the latest snapshot (if any) and the batches after it, up to `upto`
    inclusive; the batch filter is on the partition column, so other folders
    are not read. `max_by` merges map-side, so a key updated in many batches
    costs one partial row per input partition.
    """
    path = path.rstrip("/")
    log = spark.read.parquet(path)
    start = _latest_snapshot(spark, path, before=upto)
    if start is not None:
        saved = spark.read.parquet(f"{path}/{start.folder}").withColumn("batch_id", F.lit(start.snapshot))
        log = log.where(F.col("batch_id") > start.snapshot).unionByName(saved)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    rank = order if order is not None else F.col("batch_id")
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), rank).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])

