"""Data-quality checks: key violations, column profiles and format checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.functions.times import is_strict_local_time


def key_violations(df: DataFrame, key: str, count_name: str = "rows_count") -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
            .where(F.col(key).isNull() | (F.col(count_name) > 1)))


def key_violations_with_versions(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Like `key_violations`, plus how many distinct rows (over `columns`) share the key.

    Rows are first reduced to distinct (row, copies) pairs, shuffled by the
    whole row, so repeated copies of a hot key collapse before the key shuffle.
    """
    distinct_rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (distinct_rows.groupBy(key)
            .agg(F.sum("_copies").cast("bigint").alias("rows_count"),
                 F.count(F.lit(1)).alias("distinct_rows"))
            .where(F.col(key).isNull() | (F.col("rows_count") > 1)))


# Characters that make a text blank: spaces, tabs, carriage returns and line feeds.
BLANK_TEXT = r"^[ \t\r\n]*$"


def column_profile(df: DataFrame) -> DataFrame:
    """Per column of a simple type, in table order: rows, NULLs, blank texts and distinct non-NULL values.

    Each row gives one narrow (column, value) pair per column. Equal pairs are
    counted, merging before the shuffle, and all four measures follow from
    these counts.
    """
    def comparable(f: T.StructField) -> Column:
        value = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = F.when(value == 0, F.lit(0.0)).otherwise(value)  # -0.0 equals 0.0
        return value.cast("string")

    def pairs(value) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(f.name).alias("column_name"), value(f).alias("value"))
                                  for f in df.schema.fields]))

    counted = df.select(pairs(comparable)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A count of zero for each column, so that an empty table is profiled too.
    none = df.sparkSession.range(1).select(pairs(lambda f: F.lit(None).cast("string"))).withColumn("n", F.lit(0))
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    blank = F.col("column_name").isin(texts) & F.col("value").rlike(BLANK_TEXT)
    return counted.unionByName(none).groupBy("column_name").agg(
        F.sum("n").alias("rows_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count")).orderBy(
            F.array_position(F.array(*map(F.lit, df.columns)), F.col("column_name")))


def time_format_violations(df: DataFrame, id_col: str, time_col: str) -> DataFrame:
    """Rows whose time text is NULL (missing) or not a strict zero-padded time (bad_format)."""
    ok = is_strict_local_time(time_col)
    issue = F.when(F.col(time_col).isNull(), "missing").when(~ok, "bad_format")
    return (df.select(id_col, time_col, issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def exact_duplicates(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct row over `columns` (NULLs equal), with its number of copies."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))


def copy_differences(source: DataFrame, copy: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows over `columns` that `source` and `copy` hold a different number of times, with both numbers.

    NULL equals NULL and nothing else. Repeats are counted before the shuffle.
    """
    held = source.select(*columns, F.lit(1).alias("s"), F.lit(0).alias("c")).unionByName(
        copy.select(*columns, F.lit(0).alias("s"), F.lit(1).alias("c")))
    return (held.groupBy(*columns).agg(F.sum("s").alias("source_copies"), F.sum("c").alias("snapshot_copies"))
            .where("source_copies != snapshot_copies"))
