"""Streaming ingest of applications CSV files landing in a folder, and approval marts kept up to date from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendspark.operators.applications import clean_applications
from lendspark.operators.marts import MARTS, group_totals, mart_of_totals, merge_totals
from lendspark.schemas import APPLICATION_SCHEMA, CLEAN_SCHEMA
from lendspark.sources.csv import CSV_READ_OPTIONS, cells_schema, typed_cells
from lendspark.sources.parquet import write_parquet
from lendspark.streaming.sinks import drain


def _new_applications(spark: SparkSession, landing: str, max_files_per_trigger: int | None) -> DataFrame:
    # The source forgets files older than maxFileAge, and would then read them again if they were touched.
    reader = (spark.readStream.options(**CSV_READ_OPTIONS).option("header", "true")
              .option("enforceSchema", "true").option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
              .schema(cells_schema(APPLICATION_SCHEMA)))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return clean_applications(typed_cells(reader.csv(landing), APPLICATION_SCHEMA))


def ingest_applications_csv(spark: SparkSession, landing: str, output: str, checkpoint: str,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Clean each new CSV file in `landing` and append its rows to Parquet with a commit log.

    The file source records processed files in the checkpoint, so a rerun
    skips them; cells bind by position exactly as the batch job reads them.
    """
    cleaned = _new_applications(spark, landing, max_files_per_trigger)
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return drain(writer)


BEFORE_FILES = -1  # stands for the batch of the rows that the marts begin with


def _add_to_marts(clean: DataFrame, output: str, batch_id: int) -> None:
    spark = clean.sparkSession
    detail = f"{output}/applications_cleaned/batch_id={batch_id}"
    write_parquet(clean, detail)
    for name, (keys, measures) in MARTS.items():
        totals = group_totals(spark.read.schema(CLEAN_SCHEMA).parquet(detail), keys)
        if batch_id > BEFORE_FILES:
            earlier = spark.read.parquet(f"{output}/totals/{name}/batch_id={batch_id - 1}")
            totals = merge_totals(earlier.unionByName(totals), keys)
        write_parquet(totals, f"{output}/totals/{name}/batch_id={batch_id}")
        stored = spark.read.parquet(f"{output}/totals/{name}/batch_id={batch_id}")
        write_parquet(mart_of_totals(stored, keys, measures), f"{output}/{name}")


def start_marts(clean: DataFrame, output: str) -> None:
    """Begin the marts under `output` with the cleaned rows known so far, which may be none."""
    _add_to_marts(clean, output, BEFORE_FILES)


def update_marts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add the applications CSV files that are new in `landing` to the detail and the marts under `output`.

    Each micro-batch stores its cleaned rows and the unrounded totals per
    group of everything up to it, made from its own rows and the totals of the
    batch before; earlier applications are not read. The checkpoint knows the
    files by path, so one that arrives again counts once. A batch that is
    run again after a failure replaces its own folders. `start_marts` comes first.
    """
    writer = (_new_applications(spark, landing, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: _add_to_marts(batch, output, batch_id)))
    return drain(writer)
