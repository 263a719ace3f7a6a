"""Detail datasets as single CSV files for upload to a dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.plans._inputs import cleaned
from lendspark.plans.jobs import run_export
from lendspark.schemas import CLEAN_SCHEMA, FLAT_EVENT_SCHEMA, MESSAGE_SCHEMA
from lendspark.session import work_dir
from lendspark.sources.csv import read_csv_export
from lendspark.sources.parquet import write_parquet
from lendspark.sources.tables import stream_table
from lendspark.streaming.events import flatten_to_parquet


def filled_cells(spark: SparkSession, path: str, size_mib: float) -> DataFrame:
    """Per column of an exported CSV dataset its position, name, records and cells that are not NULL."""
    names = spark.read.option("header", "true").csv(path).columns
    cells = read_csv_export(spark, path, T.StructType([T.StructField(name, T.StringType()) for name in names]))
    counts = cells.agg(F.count(F.lit(1)).alias("rows_count"), F.array(*[F.count(name) for name in names]).alias("filled"))
    return (counts.select("rows_count", F.posexplode(F.arrays_zip(F.array(*map(F.lit, names)).alias("name"), "filled")))
            .select((F.col("pos") + 1).alias("position"), F.col("col")["name"].alias("column_name"), "rows_count",
                    F.col("col")["filled"].alias("filled_cells"), F.lit(size_mib).alias("size_mib")))


def export_files(spark: SparkSession, sources: dict[str, tuple[str, T.StructType]], target: str) -> DataFrame:
    """Write the committed parts of each named Parquet dataset to one CSV file in `<target>/<name>`; report its columns.

    An earlier export is replaced; a dataset without part files is an error.
    """
    reports = []
    for name, (path, schema) in sources.items():
        summary = run_export(spark, path, f"{target}/{name}", schema, single_file=True).first()
        reports.append(filled_cells(spark, f"{target}/{name}", summary["size_mib"]).select(F.lit(name).alias("dataset"), "*"))
    return reduce(DataFrame.unionByName, reports)


def dashboard_csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export cleaned applications and flat loan events as one CSV file each; return the report per column."""
    base = work_dir(spark, "dashboard-files")
    write_parquet(cleaned(spark, tables_dir), f"{base}/applications")
    messages = stream_table(spark, tables_dir, "loan_messages", MESSAGE_SCHEMA)
    flatten_to_parquet(messages, f"{base}/events", f"{base}/checkpoint")
    return export_files(spark, {"batch_applications": (f"{base}/applications", CLEAN_SCHEMA),
                                "streaming_loan_events": (f"{base}/events", FLAT_EVENT_SCHEMA)}, f"{base}/csv")
