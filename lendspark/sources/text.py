"""Text files read as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendspark.session import shared_dir

# Splits whose line offsets may be broadcast to every task (one small row each).
MAX_BROADCAST_SPLITS = 200_000


def read_lines(spark: SparkSession, path: str, max_broadcast_splits: int = MAX_BROADCAST_SPLITS) -> DataFrame:
    """Lines of the text files under `path` with file name and 1-based line number.

    A file may be split across tasks, so a line's number is the lines in the
    file's earlier splits plus its position in its own split. Rows of one split
    are read in order by one task and carry consecutive row ids, so the
    position is the row id minus the split's first row id. Only the small
    per-split table (one row per split) is aggregated, checkpointed and
    joined back: broadcast when its counted size is within
    `max_broadcast_splits`, otherwise by a shuffle join whose partitions are
    bounded by split size. No file is ever gathered into one task.
    """
    shared_dir(spark)
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"))
    splits = raw.groupBy("file_name", "_split").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_name", "_split", "_first_row",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_lines_before")).checkpoint()
    side = F.broadcast(offsets) if offsets.count() <= max_broadcast_splits else offsets
    numbered = raw.join(side, ["file_name", "_split"])
    return numbered.select(
        "file_name",
        (F.col("_lines_before") + F.col("_row") - F.col("_first_row") + 1).cast("bigint").alias("line_number"),
        "line")
