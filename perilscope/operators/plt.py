"""Period loss tables: location losses rolled up to one row per event occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.functions.columns import stable_sum
from perilscope.schemas import ID, PLT_KEYS, PLT_PORTFOLIO_KEYS

_ID_COLUMNS = ("PeriodId", "EventId", "LobId")


def rollup(losses: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Sum of Loss per key; null keys form groups of their own; all-null losses give null."""
    return losses.groupBy(*by, *keys).agg(stable_sum("Loss").alias("Loss"))


def typed_plt(rolled: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Output layout: ids as decimal(38,0), Loss after the two dates."""
    cols = []
    for k in keys:
        c = F.col(k).cast(ID).alias(k) if k in _ID_COLUMNS else F.col(k)
        cols.append(c)
        if k == "LossDate":
            cols.append(F.col("Loss"))
    return rolled.select(*by, *cols)


def plt_by_lob(losses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Nine-key rollup; LobId comes from the data, not from the name."""
    return typed_plt(rollup(losses, PLT_KEYS, by), PLT_KEYS, by)


def plt_by_lob_in_order(losses: DataFrame, often: float = 0.01) -> DataFrame:
    """:func:`plt_by_lob` with the rows of a period together and in order, for tables that are written and aggregated further.

    Losses are sorted before the shuffle, since neighbours that are alike take less room there and in files, and
    later sums over events and periods find most of their rows in one file. Periods with more than the share ``often``
    of all rows, and rows without a period, are summed before the shuffle instead, so a large storm burdens no single task.
    """
    found = losses.freqItems(["PeriodId"], often).first()
    large = F.coalesce(F.col("PeriodId").isin([p for p in found[0] or [] if p is not None]), F.lit(True))
    order = ["PeriodId", "EventId", "EventDate", "LossDate", "LobName"]
    # Without the observation the optimizer drops the order, as it does not matter to sums.
    small = losses.where(~large).select(*PLT_KEYS, "Loss").sortWithinPartitions(*order).observe("sorted losses", F.count(F.lit(1)).alias("rows"))
    return plt_by_lob(small.repartition("PeriodId")).unionByName(plt_by_lob(losses.where(large))).sortWithinPartitions(*order)


def plt_portfolio(losses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Seven-key rollup over every line, unknown and null lines included."""
    return typed_plt(rollup(losses, PLT_PORTFOLIO_KEYS, by), PLT_PORTFOLIO_KEYS, by)


def with_plain_ids(plt: DataFrame) -> DataFrame:
    """A written PLT with its ids as bigint again, to be aggregated like losses."""
    return plt.withColumns({c: F.col(c).cast("bigint") for c in _ID_COLUMNS if c in plt.columns})
