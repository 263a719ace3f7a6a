"""Erasing everything stored about customers who asked for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.sources.switched import clear_previous, read_current, replace_table


def erase_customers(requests: DataFrame, datasets: dict[str, tuple[str, T.StructType]], receipt_path: str) -> DataFrame:
    """Remove all rows of the requested `customer_id`s from each dataset; return the receipt.

    `datasets` gives the path and schema of each by name; they are tables written by
    `sources.switched.replace_table`. The receipt, rows per dataset and customer as found before any is
    removed, goes to `receipt_path`, which must be new, so no earlier receipt is lost.
    Afterwards no data file of a dataset holds a row of these customers, the previous version's files included.
    After a failure each dataset is complete, with or without the rows, and the job can run again.
    Rows without customer_id always stay.
    """
    spark = requests.sparkSession
    asked = requests.where("customer_id is not null").select("customer_id").distinct()
    stored = {name: read_current(spark, *place) for name, place in datasets.items()}
    found = [rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("erased_rows")).join(asked, "customer_id", "left_semi")
             .select(F.lit(name).alias("dataset"), "customer_id", "erased_rows") for name, rows in stored.items()]
    reduce(DataFrame.unionByName, found).write.mode("errorifexists").parquet(receipt_path)
    receipt = spark.read.parquet(receipt_path)
    for name, (path, schema) in datasets.items():
        leaving = receipt.where(F.col("dataset") == name).select("customer_id")
        if not leaving.isEmpty():
            replace_table(stored[name].join(leaving, "customer_id", "left_anti").select(*schema.fieldNames()), path)
        clear_previous(spark, path, schema)
    return receipt
