"""Shared input loading for the report functions."""

from pyspark.sql import DataFrame, SparkSession

from lendspark.operators.applications import clean_applications
from lendspark.operators.events import flatten_loan_events, parsed_messages
from lendspark.session import use_utc
from lendspark.sources.tables import read_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table `name` of the folder, with the session showing times in UTC."""
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned applications of the folder."""
    return clean_applications(table(spark, tables_dir, "applications"))


def flat_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat loan-event rows (one per message and document) of the folder."""
    return flatten_loan_events(table(spark, tables_dir, "loan_messages"))


def message_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed loan-event messages of the folder, one row per non-blank message."""
    return parsed_messages(table(spark, tables_dir, "loan_messages"))
