"""Event- and period-level analytics of the loss tables: event loss table,
period losses, drill-downs, top events and periods, AAL splits, footprints,
frequency and severity summaries.

Every query is a chain of ``groupBy`` steps over the whole tables; top-k
reports use Spark's distributed ``orderBy().limit()`` and number only the
``k`` rows kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilscope.functions.columns import country_of, utc_month
from perilscope.operators.events import event_losses, listed_lines, with_periods
from perilscope.operators.ordering import number_rows, with_previous
from perilscope.plans import tables
from perilscope.plans.curve_reports import sample_of
from perilscope.session import new_folder
from perilscope.settings import ReportSettings
from perilscope.sources.sinks import write_csv

DEFAULT = ReportSettings()


def _aal(c, s: ReportSettings):
    return F.coalesce(F.sum(c), F.lit(0.0)) / F.lit(float(s.periods))


def event_loss_table_from(gu: DataFrame) -> DataFrame:
    """Loss per event occurrence and line; null periods and names are groups of their own."""
    return gu.groupBy("EventId", "PeriodId", "EventDate", "LobName").agg(F.sum("Loss").alias("Sum_Loss"))


def event_loss_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-up event loss table, largest loss first, kept as Parquet and as CSV."""
    folder, table = new_folder(spark, "event_loss_table"), event_loss_table_from(tables.gu(spark, data_dir))
    write_event_loss_table(table, f"{folder}/parquet")
    saved = spark.read.schema(table.schema).parquet(f"{folder}/parquet")
    write_csv(saved, f"{folder}/csv")
    return saved.orderBy(F.desc_nulls_last("Sum_Loss"), "EventId", "PeriodId")


def write_event_loss_table(table: DataFrame, parquet_path: str, csv_path: str | None = None) -> None:
    """Keep the event loss table as Parquet for reuse, and optionally as CSV with a header."""
    table.write.mode("overwrite").parquet(parquet_path)
    if csv_path:
        table.write.mode("overwrite").option("header", True).csv(csv_path)


def aal_summary(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Ground-up AAL by line name as written (null and misspelt names included), by name."""
    gu = tables.gu(spark, data_dir)
    return gu.groupBy("LobName").agg(
        (F.coalesce(F.sum("Loss"), F.lit(0.0)) / F.lit(float(s.speriod)) / F.lit(float(s.samples))).alias("AAL")
    ).orderBy("LobName")


def period_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per perspective, line and period: occurrences, largest event loss and total loss."""
    def per_table(t: DataFrame) -> DataFrame:
        ev = event_losses(t, ["LobName"], dated=True)
        return ev.groupBy("LobName", "PeriodId").agg(
            F.count("*").alias("EventCount"), F.max("Loss").alias("MaxEventLoss"), F.sum("Loss").alias("TotalLoss")
        )

    return tables.per_perspective(spark, data_dir, per_table)


def split_date_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with more than one event date in a period (several occurrences under the dated key)."""
    gu = with_periods(tables.gu(spark, data_dir))
    dated = gu.groupBy("EventId", "PeriodId", "EventDate").agg(F.count("*").alias("n"), F.sum("Loss").alias("Loss"))
    pairs = dated.groupBy("EventId", "PeriodId").agg(
        F.count("*").alias("DateCount"),
        F.min("EventDate").alias("FirstDate"),
        F.max("EventDate").alias("LastDate"),
        F.sum("n").alias("Rows"),
        F.sum("Loss").alias("Loss"),
    )
    return pairs.where(F.col("DateCount") >= 2)


def period_drilldown(spark: SparkSession, data_dir: str, period: int = 183417) -> DataFrame:
    """All events of one period with loss, locations and rows per event date and line."""
    gu = tables.gu(spark, data_dir).where(F.col("PeriodId") == period)
    return gu.groupBy("EventId", "EventDate", "LobName").agg(
        F.sum("Loss").alias("Loss"),
        F.countDistinct("LocationName").alias("Locations"),
        F.count("*").alias("Rows"),
    )


def event_drilldown(spark: SparkSession, data_dir: str, event: int = 9431207) -> DataFrame:
    """One event's losses by period, dates and line, ordered by period."""
    gu = tables.gu(spark, data_dir).where(F.col("EventId") == event)
    return gu.groupBy("PeriodId", "EventDate", "LossDate", "LobName").agg(
        F.sum("Loss").alias("Loss"), F.count("*").alias("Rows")
    ).orderBy("PeriodId", "EventDate", "LossDate", "LobName")


def _top(df: DataFrame, order, k: int) -> DataFrame:
    """The first ``k`` rows by ``order`` with Position 1..k (distributed top-k, then number k rows)."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("Position"), *df.columns)


def top_events(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` largest ground-up event occurrences of the portfolio."""
    ev = event_losses(tables.gu(spark, data_dir), [], dated=True).where(F.col("Loss").isNotNull())
    return _top(ev.select("EventId", "PeriodId", "EventDate", "Loss"),
                [F.desc("Loss"), F.asc("EventId"), F.asc("PeriodId"), F.asc("EventDate")], k)


def top_periods(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` periods with the largest total ground-up loss, with their largest event."""
    ev = event_losses(tables.gu(spark, data_dir), [], dated=True)
    per = ev.groupBy("PeriodId").agg(
        F.sum("Loss").alias("TotalLoss"),
        F.max("Loss").alias("MaxEventLoss"),
        F.countDistinct("EventId").alias("Events"),
    ).where(F.col("TotalLoss").isNotNull())
    return _top(per, [F.desc("TotalLoss"), F.asc("PeriodId")], k)


def location_aal(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """AAL per location name on both perspectives (0 where a table lacks the location)."""
    both = tables.both(spark, data_dir)
    return both.groupBy("LocationName").agg(
        _aal(F.when(F.col("Perspective") == "GU", F.col("Loss")), s).alias("AAL_GU"),
        _aal(F.when(F.col("Perspective") == "GR", F.col("Loss")), s).alias("AAL_GR"),
    )


def location_max_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest single event loss of each location and the event causing it (ties to the smallest key)."""
    ev = event_losses(tables.gu(spark, data_dir), ["LocationName"], dated=True).where(F.col("Loss").isNotNull())
    best = ev.groupBy("LocationName").agg(
        F.min(F.struct((-F.col("Loss")).alias("neg"), "EventId", "PeriodId", "EventDate")).alias("b")
    )
    return best.select("LocationName", (-F.col("b.neg") + F.lit(0.0)).alias("MaxLoss"), "b.EventId", "b.PeriodId", "b.EventDate")


def aal_by_peril_region(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """AAL per perspective, peril and region as written."""
    return tables.per_perspective(spark, data_dir, lambda t: t.groupBy("Peril", "Region").agg(_aal("Loss", s).alias("AAL")))


def gross_to_ground_up(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Gross over ground-up AAL per line name, in one pass over both tables."""
    both = tables.both(spark, data_dir)
    out = both.groupBy("LobName").agg(
        _aal(F.when(F.col("Perspective") == "GU", F.col("Loss")), s).alias("AAL_GU"),
        _aal(F.when(F.col("Perspective") == "GR", F.col("Loss")), s).alias("AAL_GR"),
    )
    return out.withColumn("Ratio", F.when(F.col("AAL_GU") == 0, F.lit(None)).otherwise(F.col("AAL_GR") / F.col("AAL_GU")))


def event_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: rows, distinct locations, lines and event dates hit, and total loss."""
    # Distinct counts copy their input once for each column, so the rows are summed first.
    hits = tables.gu(spark, data_dir).groupBy("EventId", "LocationName", "LobName", "EventDate").agg(F.count("*").alias("Rows"), F.sum("Loss").alias("Loss"))
    return hits.groupBy("EventId").agg(
        F.sum("Rows").alias("Rows"),
        F.countDistinct("LocationName").alias("Locations"),
        F.countDistinct("LobName").alias("Lines"),
        F.countDistinct("EventDate").alias("Dates"),
        F.sum("Loss").alias("Loss"),
    )


def loss_to_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windstorm damage ratio per location and event: loss over the location's windstorm value."""
    gu = tables.gu(spark, data_dir).where((F.col("Peril") == "WS") & F.col("LocationId").isNotNull())
    loss = gu.groupBy("LocationId", "EventId").agg(F.sum("Loss").alias("Loss"))
    tiv = F.coalesce(F.col("WSCV1VAL"), F.lit(0.0)) + F.coalesce(F.col("WSCV2VAL"), F.lit(0.0)) + F.coalesce(F.col("WSCV3VAL"), F.lit(0.0))
    loc = tables.locations(spark, data_dir).where(F.col("LOCNUM").isNotNull()) \
        .groupBy(F.col("LOCNUM").alias("LocationId")).agg(F.max(tiv).alias("TIV"))
    out = loss.join(loc, "LocationId", "left")
    return out.withColumn("Ratio", F.when(F.col("TIV").isNull() | (F.col("TIV") == 0), F.lit(None)).otherwise(F.col("Loss") / F.col("TIV")))


def aal_by_sample(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """AAL per simulation sample and perspective (all samples present) with the spread across samples."""
    both = tables.both(spark, data_dir).withColumn("Sample", sample_of("PeriodId", s)).where(F.col("Sample").isNotNull())
    per = both.groupBy("Perspective", "Sample").agg((F.coalesce(F.sum("Loss"), F.lit(0.0)) / F.lit(float(s.speriod))).alias("AAL"))
    spine = spark.createDataFrame([(p, i) for p in ("GU", "GR") for i in range(1, s.samples + 1)], "Perspective string, Sample int")
    full = spine.join(per, ["Perspective", "Sample"], "left").withColumn("AAL", F.coalesce("AAL", F.lit(0.0)))
    w = Window.partitionBy("Perspective")
    mean = F.avg("AAL").over(w)
    spread = F.when(mean == 0, F.lit(None)).otherwise((F.max("AAL").over(w) - F.min("AAL").over(w)) / mean)
    return full.select("Perspective", "Sample", "AAL", spread.alias("Spread"))


def occurrence_frequency(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """How many of the N periods have 0, 1, 2, ... event occurrences, with the mean occurrence rate."""
    gu = with_periods(tables.gu(spark, data_dir))
    occ = gu.groupBy("PeriodId", "EventId", "EventDate").agg(F.lit(1).alias("o"))
    per = occ.groupBy("PeriodId").agg(F.count("*").alias("Occurrences"))
    total = per.agg(F.coalesce(F.sum("Occurrences"), F.lit(0)).alias("total"))
    in_range = per.where((F.col("PeriodId") >= 1) & (F.col("PeriodId") <= s.periods))
    dist = in_range.groupBy("Occurrences").agg(F.count("*").alias("Periods"))
    zero = in_range.agg(F.lit(0).cast("bigint").alias("Occurrences"), (F.lit(s.periods) - F.count("*")).alias("Periods")) \
        .where(F.col("Periods") > 0)
    out = dist.unionByName(zero).crossJoin(total)
    return out.select("Occurrences", "Periods", (F.col("total") / F.lit(float(s.periods))).alias("MeanRate")).orderBy("Occurrences")


SEVERITY_BANDS = (
    ("0-1e3", 0.0, 1e3),
    ("1e3-1e4", 1e3, 1e4),
    ("1e4-1e5", 1e4, 1e5),
    ("1e5-1e6", 1e5, 1e6),
    ("1e6-1e7", 1e6, 1e7),
)


def severity_band(c):
    """Decade band of a loss: negative, half-open decades from 0, and 1e7+."""
    expr = F.when(c < 0, F.lit("negative"))
    for name, lo, hi in SEVERITY_BANDS:
        expr = expr.when((c >= lo) & (c < hi), F.lit(name))
    return expr.otherwise(F.lit("1e7+"))


def severity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ground-up event losses counted, summed and maximised per decade band."""
    ev = event_losses(tables.gu(spark, data_dir), [], dated=True).where(F.col("Loss").isNotNull())
    return ev.groupBy(severity_band(F.col("Loss")).alias("Band")).agg(
        F.count("*").alias("Events"), F.sum("Loss").alias("Loss"), F.max("Loss").alias("MaxLoss")
    )


def monthly_event_loss(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Seasonality: loss, rows and distinct events per UTC calendar month of the event and peril."""
    gu = tables.gu(spark, data_dir)
    out = gu.groupBy(utc_month("EventDate", spark).alias("Month"), "Peril").agg(
        F.countDistinct("EventId").alias("Events"), F.count("*").alias("Rows"), F.sum("Loss").alias("Loss")
    )
    return out.withColumn("AnnualLoss", F.col("Loss") / F.lit(float(s.periods)))


def late_loss_rows(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Rows booked more than ``days`` after their event, per perspective and line."""
    lag = F.unix_micros("LossDate") - F.unix_micros("EventDate")
    late = lag > F.lit(days * 86400 * 1_000_000)
    out = tables.per_perspective(spark, data_dir, lambda t: t.groupBy("LobName").agg(
        F.count(F.when(late, 1)).alias("LateRows"),
        F.sum(F.when(late, F.col("Loss"))).alias("LateLoss"),
        F.max(F.when(late, lag)).alias("MaxLagMicros"),
        F.sum("Loss").alias("Total"),
    )).where(F.col("LateRows") > 0)
    return out.select(
        "Perspective", "LobName", "LateRows", "LateLoss",
        F.floor(F.col("MaxLagMicros") / F.lit(86400 * 1_000_000)).cast("int").alias("MaxLagDays"),
        F.when(F.col("Total").isNull() | (F.col("Total") == 0), F.lit(None)).otherwise(F.col("LateLoss") / F.col("Total")).alias("LateShare"),
    )


def severity_fit(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Lognormal maximum-likelihood fit (Mu, Sigma) of each line's positive event losses."""
    ev = event_losses(listed_lines(tables.gu(spark, data_dir), s.lob_names), ["LobName"], dated=True)
    lg = ev.where(F.col("Loss") > 0).select("LobName", F.log("Loss").alias("x"))
    return lg.groupBy("LobName").agg(
        F.count("*").alias("Events"), F.avg("x").alias("Mu"), F.sqrt(F.var_pop("x")).alias("Sigma")
    ).where(F.col("Events") >= 2)


def approx_event_count(spark: SparkSession, data_dir: str, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct events per perspective and line from a theta sketch.

    The sketch is exact below ``2**lg_nom_entries`` distinct values and has a
    relative standard error of about ``1/sqrt(2**lg_nom_entries)`` above it.
    """
    def per_table(t: DataFrame) -> DataFrame:
        sk = t.groupBy("LobName").agg(F.theta_sketch_agg("EventId", lg_nom_entries).alias("sk"))
        return sk.select("LobName", F.round(F.theta_sketch_estimate("sk")).cast("bigint").alias("Events"))

    return tables.per_perspective(spark, data_dir, per_table)


def loss_step_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio event losses in descending order with the step from the previous event.

    Positions are numbered across range partitions (no single-task window) and
    the previous loss is found by an equi-join on position.
    """
    ev = event_losses(tables.gu(spark, data_dir), [], dated=True).where(F.col("Loss").isNotNull())
    order = [F.desc("Loss"), F.asc("EventId"), F.asc("PeriodId"), F.asc("EventDate")]
    numbered = number_rows(ev, order, "Position")
    stepped = with_previous(numbered, "Position", "Loss", "prev")
    return stepped.select(
        "Position", "EventId", "PeriodId", "EventDate", "Loss",
        F.coalesce(F.col("Loss") - F.col("prev"), F.lit(0.0)).alias("Step"),
    )


def report_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries of the loss data (text before the first underscore of LocationName) with row shares."""
    c = tables.per_perspective(
        spark, data_dir, lambda t: t.groupBy(country_of("LocationName").alias("Country")).agg(F.count("*").alias("Rows"))
    )
    # One row per perspective and country: the window runs over that small table.
    share = F.col("Rows") / F.sum("Rows").over(Window.partitionBy("Perspective"))
    return c.select("Perspective", "Country", "Rows", share.alias("Share"))


class CountryFinding(ValueError):
    """The loss data names no country, or more than one, of which ``largest`` has most rows."""

    def __init__(self, message: str, largest: str | None = None):
        super().__init__(message)
        self.largest = largest


def resolve_country(country_rows: DataFrame, country: str | None = None, strict: bool = True) -> str:
    """The report's country: the caller's, else the one with most rows over both perspectives.

    The driver receives the ten largest countries. With more than one country
    present, ``strict`` raises a :class:`CountryFinding` naming these.
    """
    if country is not None:
        return country
    counts = country_rows.groupBy("Country").agg(F.sum("Rows").alias("n")).where("Country is not null").orderBy(F.desc("n"), "Country").limit(10).collect()
    if not counts:
        raise CountryFinding("no rows to take a country from")
    if len(counts) > 1 and strict:
        found = ", ".join(f"{r['Country']!r}: {r['n']}" for r in counts)
        raise CountryFinding(f"loss data spans more than one country ({found}); pass the country explicitly", counts[0]["Country"])
    return counts[0]["Country"]
