"""The loss report queries: EP, STATS and PLT at line and portfolio level.

Each function takes a Spark session and the folder holding the input tables
and returns a lazy DataFrame. Perspective GU reads ``gu_losses`` and GR reads
``gr_losses``; both run in one plan with ``Perspective`` as a grouping key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.functions.columns import lob_id_of
from perilscope.operators import plt as plt_ops
from perilscope.operators import stats as stats_ops
from perilscope.operators.curves import ep_type_order
from perilscope.operators.ep import ep_table
from perilscope.operators.events import listed_lines
from perilscope.operators.output import sort_bounded
from perilscope.plans import tables
from perilscope.settings import ReportSettings

DEFAULT = ReportSettings()


def ep_by_lob_from(losses: DataFrame, s: ReportSettings = DEFAULT, by: tuple[str, ...] = ("Perspective",)) -> DataFrame:
    """EP table per line: nearest OEP rank per target, AEP at the same rank, dated events."""
    ep = ep_table(listed_lines(losses, s.lob_names), [*by, "LobName"], s.periods, s.return_periods,
                  dated=True, rate_decimals=s.rate_decimals, selection="shared", keep_pos=True)
    return ep.select(*by, "EPType", "Loss", "ReturnPeriod", lob_id_of("LobName", s.lob_names).alias("LobId"), "LobName", "pos")


def ep_by_lob(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Exceedance-probability table per perspective and line (48 rows per line present)."""
    out = tables.per_perspective(spark, data_dir, lambda t: ep_by_lob_from(t, s, by=()))
    return sort_bounded(out, "Perspective", "LobId", ep_type_order(), "pos").drop("pos")


def ep_portfolio_from(losses: DataFrame, s: ReportSettings = DEFAULT, by: tuple[str, ...] = ("Perspective",)) -> DataFrame:
    """EP table of all rows together: events are summed across lines before the period maximum."""
    return ep_table(losses, list(by), s.periods, s.return_periods, dated=True,
                    rate_decimals=s.rate_decimals, selection="shared", keep_pos=True)


def ep_portfolio(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Portfolio exceedance-probability table per perspective (48 rows each)."""
    out = tables.per_perspective(spark, data_dir, lambda t: ep_portfolio_from(t, s, by=()))
    return sort_bounded(out, "Perspective", ep_type_order(), "pos").drop("pos")


def lob_stats(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """AAL per perspective and line name as written, gross statistics from gross input."""
    return tables.per_perspective(spark, data_dir, lambda t: stats_ops.lob_stats(t, s.periods, (), s.lob_names))


def portfolio_stats(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Portfolio AAL per perspective; an empty perspective still gets its row with 0."""
    return tables.per_perspective(spark, data_dir, lambda t: stats_ops.portfolio_stats(t, s.periods))


def plt_by_lob(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Period loss table by line: one row per event occurrence and line, per perspective."""
    return tables.per_perspective(spark, data_dir, plt_ops.plt_by_lob)


def plt_portfolio(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Portfolio period loss table: one row per event occurrence, every line included."""
    return tables.per_perspective(spark, data_dir, plt_ops.plt_portfolio)


def annual_loss_volatility(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Mean, standard deviation and coefficient of variation of the annual loss, by line name as written and for the portfolio.

    All simulated years count, those without loss as 0; rows outside of them are left out.
    """
    def levels(losses: DataFrame) -> DataFrame:
        years = losses.where(F.col("PeriodId").between(1, s.periods)).groupBy("LobName", "PeriodId").agg(F.coalesce(F.sum("Loss"), F.lit(0.0)).alias("L"))
        line = stats_ops.annual_volatility(years, ["LobName"], s.periods).select(F.lit("Lob").alias("Level"), "LobName", "AAL", "Std", "CV")
        total = stats_ops.annual_volatility(years.groupBy("PeriodId").agg(F.sum("L").alias("L")), [], s.periods)
        return line.unionByName(total.select(F.lit("Portfolio").alias("Level"), F.lit(None).cast("string").alias("LobName"), "AAL", "Std", "CV"))

    return tables.per_perspective(spark, data_dir, levels)


def portfolio_summary(events: DataFrame, s: ReportSettings = DEFAULT) -> DataFrame:
    """EP rows of the portfolio and one row ``AAL``, from location losses or event losses."""
    ep = ep_portfolio_from(events, s, by=()).select("EPType", "Loss", "ReturnPeriod")
    aal = stats_ops.portfolio_stats(events, s.periods).select(F.lit("AAL").alias("EPType"), F.col("AAL").alias("Loss"), F.lit(None).cast("double").alias("ReturnPeriod"))
    return ep.unionByName(aal)
