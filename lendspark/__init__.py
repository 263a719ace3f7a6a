"""lendspark: lending-data analytics on Apache Spark.

The package turns raw lending data (loan applications, loan-event messages and
outbound call records) into cleaned detail tables, approval marts, data-quality
reports, dashboard aggregates, CSV exports and streaming outputs.

Layout:
  functions/  column expressions (time parsing, decision flags, rounding, JSON)
  operators/  DataFrame -> DataFrame transformations
  sources/    readers and writers (CSV, Parquet parts, topic messages, keyed tables)
  streaming/  Structured Streaming jobs
  plans/      runnable jobs and named reports over a folder of tables
"""

__version__ = "0.1.0"
