"""A Parquet table keyed by one column, with the key checked by each job.

Parquet has no primary key, so every load checks that no key is NULL or
repeated across the existing and incoming rows before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from lendspark.session import shared_dir


class KeyViolation(RuntimeError):
    """Raised when a load would leave a NULL or repeated key in the table."""


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows, or an empty frame with `schema` when no table exists at `path`."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def create_if_absent(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Write an empty table with `schema` at `path` unless one is already there."""
    try:
        spark.read.schema(schema).parquet(path)
    except AnalysisException:
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(path)


def cross_key_violations(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row across both inputs."""
    both = (existing.select(key, F.lit(1).alias("e"), F.lit(0).alias("i"))
            .unionByName(incoming.select(key, F.lit(0).alias("e"), F.lit(1).alias("i"))))
    return (both.groupBy(key).agg(F.sum("e").cast("bigint").alias("existing_rows"),
                                  F.sum("i").cast("bigint").alias("incoming_rows"))
            .where(F.col(key).isNull() | (F.col("existing_rows") + F.col("incoming_rows") > 1)))


def checked_append(spark: SparkSession, incoming: DataFrame, path: str, key: str,
                   schema: T.StructType, fail: bool = True) -> DataFrame:
    """Append `incoming` only when the key check across existing and incoming rows is clean.

    When there are violations, nothing is written and `KeyViolation` is raised;
    without `fail` they are returned instead, materialized once.
    """
    shared_dir(spark)
    existing = read_or_empty(spark, path, schema)
    violations = cross_key_violations(existing, incoming, key).checkpoint()
    if violations.isEmpty():
        create_if_absent(spark, path, schema)
        incoming.select(*schema.fieldNames()).write.mode("append").parquet(path)
    elif fail:
        require_clean(violations)
    return violations


def require_clean(violations: DataFrame) -> None:
    """Raise `KeyViolation` when any violation was found."""
    if not violations.isEmpty():
        raise KeyViolation("key check failed; nothing was written")


def upsert(existing: DataFrame, incoming: DataFrame, key: str, columns: list[str],
           materialize: bool = False, held: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(merged rows with their source, rejected rows) of merging `incoming` into `existing`.

    Identical rows within one input count once. A key is ambiguous when it is
    NULL or has two different rows within one input; all its rows from both
    inputs are rejected. Otherwise the incoming row wins over the existing one.
    `held` are the rejected rows of earlier merges (`columns` and source): their
    keys stay ambiguous and their rows stay rejected, so merging a batch again
    changes nothing.
    Two shuffles: whole-row dedup, then one aggregate per key whose buffers
    (counts and one max_by row) merge map-side, so hot keys stay cheap. With
    `materialize`, that per-key state is checkpointed once so the merged and
    rejected outputs do not each recompute it.
    """
    tagged = (existing.select(*columns, F.lit(0).alias("_incoming"))
              .unionByName(incoming.select(*columns, F.lit(1).alias("_incoming"))))
    distinct_rows = tagged.dropDuplicates(columns + ["_incoming"]).withColumn("_held", F.lit(False))
    if held is not None:
        distinct_rows = distinct_rows.unionByName(
            held.select(*columns, F.lit(0).alias("_incoming"), F.lit(True).alias("_held")))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum(1 - F.col("_incoming")).alias("_n_existing"),
        F.sum("_incoming").alias("_n_incoming"),
        F.max_by(F.struct(*columns), F.col("_incoming")).alias("_row"),
        F.max("_incoming").alias("_from_incoming"), F.max("_held").alias("_was_held"))
    if materialize:
        per_key = per_key.checkpoint()
    ambiguous = F.col(key).isNull() | (F.col("_n_existing") > 1) | (F.col("_n_incoming") > 1) | F.col("_was_held")
    merged = per_key.where(~ambiguous).select(
        *[F.col("_row")[c].alias(c) for c in columns],
        F.when(F.col("_from_incoming") == 1, "updates").otherwise("records").alias("source"))
    bad_keys = per_key.where(ambiguous & F.col(key).isNotNull()).select(key)
    rejected = (tagged.join(bad_keys, key, "left_semi")
                .unionByName(tagged.where(F.col(key).isNull()))
                .select(*columns, F.when(F.col("_incoming") == 1, "updates").otherwise("records").alias("source")))
    if held is not None:
        # Rows of this batch that an earlier merge already rejected are counted once.
        now = incoming.select(*columns, F.lit("updates").alias("source")).distinct().alias("now")
        same = [F.col(f"old.{c}").eqNullSafe(F.col(f"now.{c}")) for c in [*columns, "source"]]
        rejected = rejected.unionByName(held.alias("old").join(now, same, "left_anti").select(*columns, "source"))
    return merged, rejected


def load_catalog_table(spark: SparkSession, rows: DataFrame, table_name: str, key: str,
                       schema: T.StructType, location: str | None = None) -> DataFrame:
    """Create a Parquet catalog table if absent and insert `rows` when the key check is clean.

    The check covers the table's current rows and the incoming ones; the
    violations are returned (empty when the rows were inserted) and nothing is
    written when there are any.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table_name} ({columns}) USING parquet{where}")
    shared_dir(spark)
    existing = spark.table(table_name)
    violations = cross_key_violations(existing, rows, key).checkpoint()
    if violations.isEmpty():
        rows.select(*schema.fieldNames()).write.insertInto(table_name)
    return violations


def single_versions(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Rows of `df` whose non-NULL key has exactly one distinct row (identical copies count once)."""
    distinct_rows = df.select(*columns).dropDuplicates(columns)
    per_key = distinct_rows.groupBy(key).agg(F.count(F.lit(1)).alias("_versions"),
                                             F.first(F.struct(*columns)).alias("_row"))
    return (per_key.where(F.col(key).isNotNull() & (F.col("_versions") == 1))
            .select(*[F.col("_row")[c].alias(c) for c in columns]))


def change_report(existing: DataFrame, incoming: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key with one version in each input: the columns whose value the incoming row changes.

    Each side is first reduced to one row per unambiguous key, so the join is
    one-to-one and never pairs up repeated versions. Values compare NULL-safely
    and exactly.
    """
    old = single_versions(existing, key, columns)
    new = single_versions(incoming, key, columns)
    value_columns = [c for c in columns if c != key]
    joined = old.alias("o").join(new.alias("n"), key)
    changed = F.filter(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in value_columns]),
        lambda x: x.isNotNull())
    return joined.select(key, changed.alias("changed_columns")).withColumn(
        "changes_count", F.size("changed_columns"))
