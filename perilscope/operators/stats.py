"""Average annual loss tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.functions.columns import lob_id_of, stable_sum
from perilscope.settings import LOB_NAMES


def aal(losses: DataFrame, by: Sequence[str], n_periods: int, name: str = "AAL") -> DataFrame:
    """Sum of loss over ``n_periods`` per group; loss-free periods count, null losses add nothing.

    Rows with a null PeriodId still count. A group whose losses are all null
    gets 0.
    """
    return losses.groupBy(*by).agg((F.coalesce(stable_sum("Loss"), F.lit(0.0)) / F.lit(float(n_periods))).alias(name))


def lob_stats(losses: DataFrame, n_periods: int, by: Sequence[str] = (), lob_names: Sequence[str] = LOB_NAMES) -> DataFrame:
    """AAL per line name as written, with placeholder Std and CV and the listed line's id."""
    out = aal(losses, [*by, "LobName"], n_periods)
    return out.select(
        *by,
        "AAL",
        F.lit(None).cast("double").alias("Std"),
        F.lit(None).cast("double").alias("CV"),
        lob_id_of("LobName", lob_names).alias("LobId"),
        "LobName",
    )


def portfolio_stats(losses: DataFrame, n_periods: int, by: Sequence[str] = ()) -> DataFrame:
    """Portfolio AAL (every row, whatever its line) with placeholder Std and CV."""
    return aal(losses, by, n_periods).select(
        *by, "AAL", F.lit(None).cast("double").alias("Std"), F.lit(None).cast("double").alias("CV")
    )


def annual_volatility(annual: DataFrame, by: Sequence[str], n_periods: int) -> DataFrame:
    """AAL, Std and CV of the annual losses ``L``, of which years without loss have no row.

    The spread of the years present and the distance of their mean from the AAL add up to the spread of all
    years, without subtracting large squares. CV is null where the AAL is 0.
    """
    share = F.count("L") / F.lit(float(n_periods))
    mean, spread = F.coalesce(F.avg("L"), F.lit(0.0)), F.coalesce(F.var_pop("L"), F.lit(0.0))
    out = annual.groupBy(*by).agg((mean * share).alias("AAL"), F.sqrt(share * (spread + mean * mean * (1 - share))).alias("Std"))
    return out.withColumn("CV", F.when(F.col("AAL") != 0, F.col("Std") / F.col("AAL")))
