"""Event and period aggregation of location losses.

Each function is one ``groupBy``; Spark's partial aggregation combines rows
map-side before the shuffle, so a storm that holds a large share of all rows
reaches the exchange as one partial row per map task rather than as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.functions.columns import stable_sum
from perilscope.settings import LOB_NAMES


def with_periods(losses: DataFrame) -> DataFrame:
    """Rows that belong to a simulated period (a null PeriodId has no place on a curve)."""
    return losses.where(F.col("PeriodId").isNotNull())


def listed_lines(losses: DataFrame, lob_names: Sequence[str] = LOB_NAMES) -> DataFrame:
    """Rows of the listed lines of business, names compared exactly."""
    return losses.where(F.col("LobName").isin(list(lob_names)))


def event_keys(dated: bool = True) -> list[str]:
    """The occurrence key: an event with two dates in one period is two occurrences when dated."""
    return ["EventId", "PeriodId", "EventDate"] if dated else ["EventId", "PeriodId"]


def event_losses(losses: DataFrame, by: Sequence[str] = (), dated: bool = True, name: str = "Loss") -> DataFrame:
    """Loss per event occurrence (and per ``by`` group); rows without a period are left out."""
    keys = [*by, *event_keys(dated)]
    return with_periods(losses).groupBy(*keys).agg(stable_sum("Loss").alias(name))


def period_losses(events: DataFrame, by: Sequence[str] = (), loss: str = "Loss") -> DataFrame:
    """Largest event loss (OEP basis) and total loss (AEP basis) of every period with loss.

    A period whose event losses are all null gets a null OEP loss and an AEP
    loss of 0.
    """
    return events.groupBy(*by, "PeriodId").agg(
        F.max(loss).alias("OEP"),
        F.coalesce(stable_sum(loss), F.lit(0.0)).alias("AEP"),
    )


def stack_bases(periods: DataFrame, by: Sequence[str] = (), bases: Sequence[str] = ("OEP", "AEP"),
                kind: str = "double") -> DataFrame:
    """Long form ``(by..., PeriodId, Basis, L)`` so one window ranks both curves.

    Built with ``explode`` rather than ``unpivot``: a generator keeps the
    input's hash partitioning, so the curve windows reuse it.
    """
    pairs = F.array(*[F.struct(F.lit(b).alias("Basis"), F.col(b).cast(kind).alias("L")) for b in bases])
    return periods.select(*by, "PeriodId", F.explode(pairs).alias("_b")).select(*by, "PeriodId", "_b.Basis", "_b.L")
