"""Parquet tables that are replaced in one step, so that readers never see half of a new version.

A new version is written beside the current one, into the folder that the version before it
used. Only then is its number added to a small log, and from that moment `read_current` takes it. A
run that fails earlier leaves the table as it was. One job at a time may replace a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.sources.keyed_table import read_or_empty
from lendspark.sources.parquet import write_parquet

LOG_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


def _version(spark: SparkSession, path: str) -> int:
    """Number of the current version; 0 for a plain Parquet folder, or none, at `path`."""
    return read_or_empty(spark, f"{path}/_versions", LOG_SCHEMA).agg(F.max("version")).first()[0] or 0


def _folder(path: str, version: int) -> str:
    return f"{path}/_version_{'even' if version % 2 == 0 else 'odd'}"


def read_current(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current version; the plain Parquet files in `path` before any replacement, and no rows without these."""
    version = _version(spark, path)
    return read_or_empty(spark, _folder(path, version) if version else path, schema)


def replace_table(df: DataFrame, path: str) -> None:
    """Make `df`, which may read the current version, the new version of the table at `path`."""
    spark = df.sparkSession
    version = _version(spark, path) + 1
    write_parquet(df, _folder(path, version))
    spark.range(version, version + 1, 1, 1).toDF("version").write.mode("append").parquet(f"{path}/_versions")


def clear_previous(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Overwrite what the version before the current one held with an empty table."""
    version = _version(spark, path)
    if not version:
        raise ValueError(f"{path} is no table written by replace_table")
    write_parquet(spark.createDataFrame([], schema), _folder(path, version - 1))
