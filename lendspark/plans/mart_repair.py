"""Approval marts compared with the cleaned detail, and rebuilt where they differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.operators.marts import MARTS, approval_mart
from lendspark.session import shared_dir
from lendspark.sources.parquet import write_parquet
from lendspark.sources.switched import read_current, replace_table


def group_differences(stored: DataFrame, expected: DataFrame, keys: list[str]) -> DataFrame:
    """One row: groups stored, expected, missing, surplus and changed. NULL keys are equal; a group stored twice is changed."""
    measures = F.struct(*[c for c in expected.columns if c not in keys]).alias("_measures")
    rows = stored.select(*keys, measures, F.lit(1).alias("_stored"), F.lit(0).alias("_expected")).unionByName(
        expected.select(*keys, measures, F.lit(0).alias("_stored"), F.lit(1).alias("_expected")))
    groups = rows.groupBy(*keys).agg(F.sum("_stored").alias("_stored"), F.sum("_expected").alias("_expected"),
                                     F.min("_measures").eqNullSafe(F.max("_measures")).alias("_same"))
    return groups.agg(
        F.coalesce(F.sum("_stored"), F.lit(0)).alias("stored_groups"),
        F.coalesce(F.sum("_expected"), F.lit(0)).alias("expected_groups"),
        F.count_if(F.col("_stored") == 0).alias("missing_groups"),
        F.count_if(F.col("_expected") == 0).alias("surplus_groups"),
        F.count_if((F.col("_stored") > 0) & (F.col("_expected") > 0) & (~F.col("_same") | (F.col("_stored") > 1)))
        .alias("changed_groups"))


def repair_marts(detail: DataFrame, marts_path: str, report_path: str) -> DataFrame:
    """Compare each mart under `marts_path` with the cleaned detail, rebuild those that differ, and return the report.

    The report tells what was found before the repair and is written to `report_path` first. A rebuilt mart is
    switched to in one step and is read with `sources.switched.read_current`; the plain folders of the batch job are taken
    as they are until then. A mart that was never written counts as empty.
    """
    spark = detail.sparkSession
    shared_dir(spark)
    expected = {name: approval_mart(detail, *mart).checkpoint() for name, mart in MARTS.items()}
    checks = [group_differences(read_current(spark, f"{marts_path}/{name}", mart.schema), mart, MARTS[name][0])
              .select(F.lit(name).alias("mart"), "*",
                      (F.col("missing_groups") + F.col("surplus_groups") + F.col("changed_groups") > 0).alias("rebuilt"))
              for name, mart in expected.items()]
    write_parquet(reduce(DataFrame.unionByName, checks), report_path)
    report = spark.read.parquet(report_path)
    for row in report.where("rebuilt").collect():  # at most one row per mart
        replace_table(expected[row.mart], f"{marts_path}/{row.mart}")
    return report
