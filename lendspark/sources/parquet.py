"""Parquet datasets: replace, partitioned writes, committed-part reads and part unions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the dataset at `path` (all of it)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def cluster_for_write(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by partition value for a partitioned write, with bounded task sizes.

    The `rebalance` hint asks adaptive execution for a shuffle by the
    partition columns whose output partitions are sized to
    `spark.sql.adaptive.advisoryPartitionSizeInBytes`: a hot value (say a third
    of all rows) is split over as many writers as its size needs, and small
    values are packed together, so each task writes few, well-sized files.
    """
    return df.hint("rebalance", *partition_by)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in `df`; other partitions stay as written.

    Uses dynamic partition overwrite for this write only.
    """
    (cluster_for_write(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def write_partitioned(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the whole dataset with one written partitioned by `partition_by` (NULL keys get their own folder)."""
    (cluster_for_write(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(*partition_by).parquet(path))


def read_date_range(spark: SparkSession, path: str, column: str, first: dt.date, last: dt.date,
                    schema: T.StructType | None = None) -> DataFrame:
    """Rows of a dataset partitioned by a date column, for first..last inclusive.

    The predicate is on the partition column, so the scan lists and reads only
    the matching partition folders (PartitionFilters in the plan).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.where((F.col(column) >= F.lit(first)) & (F.col(column) <= F.lit(last)))


def read_committed_parts(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the part files of a dataset that its writer committed.

    For a folder written by a streaming file sink, Spark reads the
    `_spark_metadata` log and takes only the files it lists; a copied or
    half-written file adds nothing. A folder with no part files is an error,
    not an empty result.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if df.isEmpty() and not df.inputFiles():  # the paths are only listed for a folder without rows
        raise FileNotFoundError(f"no committed part files under {path}")
    return df


def union_parts(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """All rows of all parts of one dataset, matched by column name, duplicates kept.

    Parts written in an older layout may lack columns; `mergeSchema` unifies
    the part schemas and fills a missing column with NULL. `columns` fixes the
    output order.
    """
    df = spark.read.option("mergeSchema", "true").parquet(path)
    if columns:
        df = df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns])
    return df


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Concatenate DataFrames by column name; a column one lacks becomes NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
