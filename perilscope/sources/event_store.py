"""Event losses kept for each loss file, so that a report after a change reads only the files that changed.

A file is known by its path, size and time of change. What each version of a file adds to every event and line is
written once, below ``<store>/events``; ``<store>/files`` lists the finished ones. The current table takes the parts
of the files that are present now: a replaced file brings a new part, and the parts of its old version and of
withdrawn files are left out. These stay in the store until its owner clears them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.functions.columns import stable_sum
from perilscope.sources.losses import conform_losses

KEYS = ("LobName", "EventId", "PeriodId", "EventDate")
PARTS = "LobName string, EventId bigint, PeriodId bigint, EventDate timestamp, Loss double, Batch string, File string"


@dataclass(frozen=True)
class Refresh:
    """The event losses of all present files, and how many files were read for them."""

    events: DataFrame
    files_read: int


def _version():
    """Name of a file's version."""
    state = [F.col(f"_metadata.{c}").cast("string") for c in ("file_path", "file_size", "file_modification_time")]
    return F.sha2(F.concat_ws("|", *state), 256)


def _finished(spark: SparkSession, store: str) -> dict[str, str]:
    """Batch of every file version whose part is complete."""
    try:
        return {r["File"]: r["Batch"] for r in spark.read.schema("File string, Batch string").parquet(f"{store}/files").collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}


def refresh_events(spark: SparkSession, losses_path: str, store: str) -> Refresh:
    """Bring the store up to date with the loss files below ``losses_path``.

    The events have ``LobName, EventId, PeriodId, EventDate, Loss``, one row for each file that holds the event and line,
    and can stand for the location losses in every report by event, period or line. A run that fails leaves parts that
    are not listed, and they are written anew the next time. The driver holds the list of files, nothing else.
    """
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(losses_path)
    present = {r["File"]: r["path"] for r in listing.select("path", _version().alias("File")).collect()}
    finished = _finished(spark, store)
    new = {file: path for file, path in present.items() if file not in finished}
    if new:
        batch = uuid.uuid4().hex
        losses = conform_losses(spark.read.parquet(*new.values()).withColumn("File", _version()), ["File"])
        parts = losses.groupBy("File", *KEYS).agg(stable_sum("Loss").alias("Loss"))
        parts.write.partitionBy("File").parquet(f"{store}/events/Batch={batch}")
        spark.createDataFrame([(file, batch) for file in new], "File string, Batch string").coalesce(1).write.mode("append").parquet(f"{store}/files")
        finished |= dict.fromkeys(new, batch)
    if not present:
        return Refresh(spark.createDataFrame([], PARTS).drop("Batch", "File"), 0)
    current = F.concat("Batch", "File").isin([finished[file] + file for file in present])
    return Refresh(spark.read.schema(PARTS).parquet(f"{store}/events").where(current).drop("Batch", "File"), len(new))
