"""Structured Streaming versions of the PLT, AAL and ingest checks.

Losses arrive as Parquet files in a folder, in any order. Sums are additive, so each micro-batch writes its
own partial sums and the table is their total: no state store is needed, no row is dropped for arriving late,
and a batch replayed after a restart replaces what it wrote before.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.operators.plt import typed_plt
from perilscope.operators.quality import flag_losses
from perilscope.schemas import LOSS_SCHEMA, PLT_KEYS
from perilscope.session import work_dir
from perilscope.settings import ReportSettings
from perilscope.sources.losses import conform_losses

DEFAULT = ReportSettings()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def stream_losses(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Conformed loss rows read as a stream from a folder of Parquet files (or one file)."""
    reader = spark.readStream.schema(LOSS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, name = os.path.split(path.rstrip("/"))
        raw = reader.option("pathGlobFilter", name).parquet(folder)
    else:
        raw = reader.parquet(path)
    return conform_losses(raw)


def _finished(spark: SparkSession, folder: str) -> dict[int, str]:
    """The completely written sub-folders ``<name>=<batch>`` of ``folder`` by batch id."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(folder)):
        return {}
    found = [s.getPath() for s in fs.listStatus(path(folder))]
    return {int(p.getName().split("=")[1]): p.toString() for p in found if fs.exists(path(p, "_SUCCESS"))}


@dataclass(frozen=True)
class RunningSums:
    """A table of sums by key, kept as one merged part and the partial sums of the batches after it.

    ``schema`` lists the keys and then the summed columns. The parts are merged once the batches hold more
    rows than the merged part, so that at most two rows are stored for each row of the table. A batch that
    is replayed replaces its own folder, or is skipped if a merge already holds it.
    """

    path: str
    schema: str
    keys: tuple[str, ...]

    def parts(self, spark: SparkSession) -> tuple[int, list[str], list[str]]:
        """The last merged batch (-1: none), the merged folder and the folders of later batches."""
        merged = _finished(spark, f"{self.path}/merged")
        last = max(merged, default=-1)
        return last, [merged[last]] if merged else [], [f for b, f in _finished(spark, f"{self.path}/batches").items() if b > last]

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the last finished batch."""
        _, merged, batches = self.parts(spark)
        if not merged + batches:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*merged, *batches)
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in rows.columns if c not in self.keys])

    def stored_rows(self, spark: SparkSession) -> DataFrame:
        """``batch`` and ``rows``: how many rows the table was stored in after each batch."""
        return spark.read.schema("batch bigint, rows bigint").parquet(f"{self.path}/stored")

    def run(self, losses: DataFrame, *sums: Column) -> None:
        """Add all that the stream ``losses`` has to offer; a later run goes on where this one ends."""
        own: list[str] = []

        def count(spark: SparkSession, folders: list[str]) -> int:
            return spark.read.schema(self.schema).parquet(*folders).count() if folders else 0

        def add(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            if batch_id <= self.parts(spark)[0]:
                return
            batch.groupBy(*self.keys).agg(*sums).write.mode("overwrite").parquet(f"{self.path}/batches/batch={batch_id}")
            own.append(f"{self.path}/batches/batch={batch_id}")
            _, merged, batches = self.parts(spark)
            base, later = count(spark, merged), count(spark, batches)
            if later > base:
                target = f"{self.path}/merged/upto={batch_id}"
                self.read(spark).write.mode("overwrite").parquet(target)
                base, later = count(spark, [target]), 0
                # What this run wrote before is in the merged part; leftovers of earlier runs are ignored from here on.
                for folder in own:
                    _delete(spark, folder)
                own[:] = [target]
            stored = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch"), F.lit(base + later).cast("bigint").alias("rows"))
            stored.write.mode("overwrite").parquet(f"{self.path}/stored/n={batch_id}")

        query = losses.writeStream.foreachBatch(add).option("checkpointLocation", f"{self.path}/_checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def plt_sums(table_path: str) -> RunningSums:
    """The line PLT (nine keys, summed Loss) kept below ``table_path``."""
    schema = ("PeriodId bigint, EventId bigint, EventDate timestamp, LossDate timestamp, Region string, "
              "Peril string, Weight double, LobId bigint, LobName string, Loss double")
    return RunningSums(table_path, schema, tuple(PLT_KEYS))


def run_streaming_plt(spark: SparkSession, source: str, table_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Add every new file of ``source`` to the PLT below ``table_path`` and return the table."""
    table = plt_sums(table_path)
    table.run(stream_losses(spark, source, max_files_per_trigger), F.sum("Loss").alias("Loss"))
    return typed_plt(table.read(spark), PLT_KEYS)


def run_streaming_aal(spark: SparkSession, source: str, table_path: str, s: ReportSettings = DEFAULT,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Add every new file of ``source`` to the loss totals below ``table_path``; return AAL and row count per line name."""
    table = RunningSums(table_path, "LobName string, Loss double, Rows bigint", ("LobName",))
    table.run(stream_losses(spark, source, max_files_per_trigger), F.sum("Loss").alias("Loss"), F.count("*").alias("Rows"))
    aal = F.coalesce("Loss", F.lit(0.0)) / F.lit(float(s.periods))
    return table.read(spark).select("LobName", aal.alias("AAL"), "Rows")


def run_streaming_quarantine(spark: SparkSession, source: str, table_path: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Split a loss stream into conformed rows and quarantined rows; return the quarantine table.

    Each micro-batch writes both outputs to batch-id folders in overwrite mode,
    so a replayed batch replaces rather than duplicates its rows.
    """
    flagged = flag_losses(stream_losses(spark, source), s.lob_names)

    def split(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.where(F.col("Issue").isNull()).drop("Issue").write.mode("overwrite").parquet(f"{table_path}/conformed/batch={batch_id}")
            batch.where(F.col("Issue").isNotNull()).write.mode("overwrite").parquet(f"{table_path}/quarantine/batch={batch_id}")
        finally:
            batch.unpersist()

    q = flagged.writeStream.foreachBatch(split).option("checkpointLocation", f"{table_path}/_checkpoint") \
        .trigger(availableNow=True).start()
    q.awaitTermination()
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOSS_SCHEMA.fields) + ", Issue string"
    return spark.read.schema(schema).parquet(f"{table_path}/quarantine/batch=*")


def streaming_plt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-up line PLT kept up to date from a stream of loss files."""
    return run_streaming_plt(spark, f"{data_dir.rstrip('/')}/gu_losses.parquet", work_dir(spark, f"streaming_plt/{uuid.uuid4().hex}"))


def streaming_aal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running ground-up AAL per line name from a stream of loss files."""
    return run_streaming_aal(spark, f"{data_dir.rstrip('/')}/gu_losses.parquet", work_dir(spark, f"streaming_aal/{uuid.uuid4().hex}"))


def streaming_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-up rows that break an ingest rule, diverted from the stream into quarantine."""
    return run_streaming_quarantine(spark, f"{data_dir.rstrip('/')}/gu_losses.parquet", work_dir(spark, f"streaming_quarantine/{uuid.uuid4().hex}"))
