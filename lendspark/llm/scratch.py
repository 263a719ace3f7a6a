"""Intermediate tables in the cluster's shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendspark.session import work_dir


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables written for one run under the folder of `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_dir(spark, name)
        self._made: dict[int, str] = {}
        self._count = 0

    def save(self, df: DataFrame) -> DataFrame:
        """Compute `df` once and return it as read back from its files; Spark deletes what it shuffled for it."""
        path = f"{self.folder}/{self._count}"
        self._count += 1
        before = self.spark.conf.get(_CLEANUP)
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(_CLEANUP, before)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self._made[id(saved)] = path
        saved._scratch = self  # keeps the id from being reused while the table is known
        return saved

    def keep_only(self, result: DataFrame) -> DataFrame:
        """Save `result`, then delete all tables that `save` wrote before."""
        earlier = list(self._made.values())
        saved = self.save(result)
        self._delete(earlier)
        self._made = {k: path for k, path in self._made.items() if path not in earlier}
        return saved

    def discard(self, *saved: DataFrame) -> None:
        """Delete tables that `save` wrote, once nothing reads them any more."""
        self._delete([self._made.pop(id(df)) for df in saved])

    def _delete(self, paths: list[str]) -> None:
        for name in paths:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
