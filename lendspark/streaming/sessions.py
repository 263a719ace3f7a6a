"""Customer sessions kept up to date from a stream of applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lendspark.operators.timelines import hourly_activity, sessions
from lendspark.streaming.sinks import ChangelogSink, drain


def sessions_to_table(clean: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Add the hourly activity of each micro-batch of cleaned applications to the table in `output`.

    A session may still grow, or join another one, when late rows arrive. So the table
    holds what sessions are made of, and no row has to be held back until a watermark
    passes. A micro-batch that runs again after a failure replaces its own rows.
    """
    writer = (clean.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(ChangelogSink(output, transform=hourly_activity)))
    return drain(writer)


def read_sessions(spark: SparkSession, output: str) -> DataFrame:
    """The sessions of all applications that have arrived so far."""
    return sessions(spark.read.parquet(output))
