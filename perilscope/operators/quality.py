"""Row validation of loss tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilscope.functions.columns import lob_id_of
from perilscope.settings import LOB_NAMES


def loss_issue(lob_names: Sequence[str] = LOB_NAMES) -> Column:
    """First broken rule of a conformed loss row, else null.

    no_period (null PeriodId), no_loss (null or NaN Loss), negative_loss,
    unknown_lob (name not exactly a listed line, or id not its position).
    """
    expected_id = lob_id_of("LobName", lob_names).cast("bigint")
    unknown = expected_id.isNull() | F.col("LobId").isNull() | (F.col("LobId") != expected_id)
    return (
        F.when(F.col("PeriodId").isNull(), F.lit("no_period"))
        .when(F.col("Loss").isNull() | F.isnan("Loss"), F.lit("no_loss"))
        .when(F.col("Loss") < 0, F.lit("negative_loss"))
        .when(unknown, F.lit("unknown_lob"))
    )


def flag_losses(conformed: DataFrame, lob_names: Sequence[str] = LOB_NAMES) -> DataFrame:
    """Every row with its ``Issue``; nothing is dropped or repaired."""
    return conformed.withColumn("Issue", loss_issue(lob_names))


def write_ingest(flagged: DataFrame, conformed_path: str, quarantine_path: str) -> None:
    """Clean rows to the conformed table, flagged rows to the quarantine table (one pass each)."""
    flagged.where(F.col("Issue").isNull()).drop("Issue").write.mode("overwrite").parquet(conformed_path)
    flagged.where(F.col("Issue").isNotNull()).write.mode("overwrite").parquet(quarantine_path)


def write_flagged(flagged: DataFrame, folder: str, flag: str = "Issue") -> DataFrame:
    """Write the rows in one pass, clean ones to ``Quarantine=false`` and the rest to ``Quarantine=true``, and read them back."""
    flagged.withColumn("Quarantine", F.col(flag).isNotNull()).write.partitionBy("Quarantine").parquet(folder)
    return flagged.sparkSession.read.schema(flagged.schema).parquet(folder).select(flagged.columns)
