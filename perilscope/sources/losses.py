"""Location-level loss tables (ground-up and gross perspectives)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.functions.columns import clean_loss, to_millis
from perilscope.schemas import LOSS_REQUIRED, LOSS_SCHEMA
from perilscope.sources.common import conform, read_table, require_columns


def conform_losses(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Declared types and the columns ``keep`` as they are, NaN losses as null, event and loss dates at millisecond precision.

    Rejects a table that lacks a required column. Ids stored as decimals are
    cast to bigint. Rows are neither dropped nor repaired.
    """
    require_columns(raw, LOSS_REQUIRED, "loss table")
    df = conform(raw, LOSS_SCHEMA, keep_extra=bool(keep))
    if "LocationId" not in df.columns:
        df = df.withColumn("LocationId", F.lit(None).cast("bigint"))
    return df.select(
        "PeriodId",
        "EventId",
        to_millis("EventDate").alias("EventDate"),
        to_millis("LossDate").alias("LossDate"),
        clean_loss("Loss").alias("Loss"),
        "Region",
        "Peril",
        "Weight",
        "LobId",
        "LobName",
        "LocationName",
        "LocationId",
        *keep,
    )


def read_losses(spark: SparkSession, path: str, perspective: str | None = None) -> DataFrame:
    """Read one perspective's loss folder (or file) and conform it.

    With ``perspective`` set, a ``Perspective`` column carries it as a literal.
    """
    df = conform_losses(read_table(spark, path))
    if perspective is not None:
        df = df.select(F.lit(perspective).alias("Perspective"), *df.columns)
    return df


def read_perspectives(spark: SparkSession, gu_path: str, gr_path: str) -> DataFrame:
    """Ground-up and gross losses as one table tagged with ``Perspective`` GU or GR."""
    return read_losses(spark, gu_path, "GU").unionByName(read_losses(spark, gr_path, "GR"))
