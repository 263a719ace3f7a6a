"""An archive of a topic's raw messages, which outlives the topic's retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendspark.functions.times import utc_date
from lendspark.operators.events import flatten_loan_events
from lendspark.schemas import MESSAGE_SCHEMA
from lendspark.sources.keyed_table import read_or_empty
from lendspark.sources.parquet import cluster_for_write, write_parquet

ARCHIVE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("archive_date", T.DateType())])
PLACE = ["topic", "partition", "offset"]


def read_topic_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived messages with `archive_date`, the UTC day of their broker time, by which the files are partitioned."""
    return read_or_empty(spark, archive, ARCHIVE_SCHEMA)


def archive_messages(messages: DataFrame, archive: str) -> None:
    """Add the messages that the archive lacks; what the topic has dropped stays archived.

    Messages are told apart by topic, partition and offset. Of the archive only the
    places of messages from the first day in `messages` on are read, so a run costs
    what the topic still holds. A run that failed is mended by the next.
    """
    spark = messages.sparkSession
    dated = messages.select(*MESSAGE_SCHEMA.fieldNames(), utc_date("timestamp").alias("archive_date"))
    first = dated.agg(F.min("archive_date")).first()[0]
    if first is None:
        return
    known = read_topic_archive(spark, archive).where(F.col("archive_date") >= F.lit(first)).select(*PLACE)
    new = dated.join(known, PLACE, "left_anti").dropDuplicates(PLACE)
    cluster_for_write(new, ["archive_date"]).write.mode("append").partitionBy("archive_date").parquet(archive)


def rebuild_flat_table(spark: SparkSession, archive: str, output: str) -> None:
    """Write the flat loan-event table anew from the archive alone."""
    write_parquet(flatten_loan_events(read_topic_archive(spark, archive)), output)
