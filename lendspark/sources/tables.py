"""Named input tables stored as Parquet under one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(base: str, name: str) -> str:
    """Path of table `name` under `base`."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table `name` from folder `base` (`<base>/<name>.parquet`)."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, schema: T.StructType) -> DataFrame:
    """Read table `name` of folder `base` as a stream, whether it is one file or a folder of part files."""
    path = table_path(base, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        path = f"{path[:-1]}[{path[-1]}]"  # streams take folders and patterns, but no single file by its name
    return spark.readStream.schema(schema).parquet(path)
