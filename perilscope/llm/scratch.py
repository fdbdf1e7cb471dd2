"""Tables that a job writes for itself in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from perilscope.session import work_dir


class Scratch:
    """A new folder below the shared checkpoint folder. Written tables cut lineage and survive lost executors."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = work_dir(spark, f"{name}-{uuid.uuid4().hex}")

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """``df`` written as the table ``name`` and read again."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        """Remove tables that :meth:`save` wrote and nothing reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
