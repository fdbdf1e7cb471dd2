"""EP variants: undated events, exact or per-curve selection, decimals, full curves,
per peril or sample, layers, and line contributions to the portfolio tail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from perilscope.functions.columns import FINE, exact_sum, lob_id_of, stable_sum, to_millis
from perilscope.operators.curves import (
    emit_ep_rows,
    ep_type_order,
    exceedance_curve,
    exceedance_curve_decimal,
    nearest_rows,
)
from perilscope.operators.ep import ep_table
from perilscope.operators.events import event_keys, event_losses, listed_lines, period_losses, stack_bases, with_periods
from perilscope.operators.long_curves import nearest, ranked
from perilscope.operators.output import sort_bounded
from perilscope.plans import tables
from perilscope.settings import ReportSettings

DEFAULT = ReportSettings()


def with_levels(losses: DataFrame, lob_names) -> DataFrame:
    """Each row once at ``Level`` Portfolio (LobName null) and, for listed lines, once at Lob.

    One scan feeds both levels; pass event losses by line, so that the copies are few.
    """
    levels = F.filter(
        F.array(
            F.struct(F.lit("Lob").alias("Level"), F.col("LobName").alias("Lob")),
            F.struct(F.lit("Portfolio").alias("Level"), F.lit(None).cast("string").alias("Lob")),
        ),
        lambda x: (x["Level"] == "Portfolio") | F.col("LobName").isin(list(lob_names)),
    )
    return losses.select(F.explode(levels).alias("lv"), *[c for c in losses.columns if c != "LobName"]).select(
        F.col("lv.Level").alias("Level"), F.col("lv.Lob").alias("LobName"), *[c for c in losses.columns if c != "LobName"]
    )


def ep_exact_match(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Ground-up EP rows whose return period is exactly a target, by line and for the portfolio.

    Undated events, unrounded rate; a target that no rank hits gives no rows.
    """
    events = event_losses(tables.gu(spark, data_dir), ["LobName"], dated=False)
    ep = ep_table(with_levels(events, s.lob_names), ["Level", "LobName"], s.periods, s.return_periods, dated=False,
                  rate_decimals=None, selection="exact", keep_pos=True)
    out = ep.select("Level", "EPType", "Loss", "ReturnPeriod", lob_id_of("LobName", s.lob_names).alias("LobId"), "LobName", "pos")
    return sort_bounded(out, "Level", "LobId", ep_type_order(), "pos").drop("pos")


def ep_nearest_per_curve(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Ground-up EP table by line: undated events, unrounded rate, each curve picks its own nearest row."""
    losses = listed_lines(tables.gu(spark, data_dir), s.lob_names)
    ep = ep_table(losses, ["LobName"], s.periods, s.return_periods, dated=False, rate_decimals=None,
                  selection="per_curve", keep_pos=True)
    out = ep.select("EPType", "Loss", "ReturnPeriod", lob_id_of("LobName", s.lob_names).alias("LobId"), "LobName", "pos")
    return sort_bounded(out, "LobId", ep_type_order(), "pos").drop("pos")


def ep_decimal_from(losses: DataFrame, s: ReportSettings = DEFAULT) -> DataFrame:
    """Decimal EP rows with the target position ``pos`` kept."""
    events = with_periods(listed_lines(losses, s.lob_names)).groupBy("LobName", *event_keys(dated=False)).agg(exact_sum("Loss", FINE).alias("Loss"))
    total = F.coalesce(F.sum("Loss"), F.lit(0).cast(FINE))
    periods = events.groupBy("LobName", "PeriodId").agg(F.max("Loss").alias("OEP"), total.alias("AEP"))
    curve = exceedance_curve_decimal(stack_bases(periods, ["LobName"], kind=FINE), ["LobName", "Basis"], s.periods)
    sel = nearest_rows(curve, ["LobName", "Basis"], s.return_periods, carry=("L", "TCE", "RPd"))

    def pick(basis: str, c: str):
        return F.first(F.when(F.col("Basis") == basis, F.col(c)), ignorenulls=True)

    wide = sel.groupBy("LobName", "pos").agg(
        pick("OEP", "L").alias("OEP_L"), pick("OEP", "TCE").alias("OEP_TCE"), pick("OEP", "RPd").alias("OEP_RP"),
        pick("AEP", "L").alias("AEP_L"), pick("AEP", "TCE").alias("AEP_TCE"), pick("AEP", "RPd").alias("AEP_RP"),
    )
    return emit_ep_rows(wide, ["LobName"]).select(
        "EPType", "Loss", "ReturnPeriod", lob_id_of("LobName", s.lob_names).alias("LobId"), "LobName", "pos"
    )


def ep_decimal(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Ground-up EP table by line in exact decimal arithmetic; TCE at rank 1 equals the loss.

    Ordered by line, then EP type, then Loss descending.
    """
    out = ep_decimal_from(tables.gu(spark, data_dir), s)
    return sort_bounded(out, "LobId", ep_type_order(), F.desc_nulls_last("Loss"), "pos").drop("pos")


def ep_decimal_gross(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """The table of :func:`ep_decimal` from gross losses."""
    out = ep_decimal_from(tables.gr(spark, data_dir), s)
    return sort_bounded(out, "LobId", ep_type_order(), F.desc_nulls_last("Loss"), "pos").drop("pos")


def ep_single_lob(spark: SparkSession, data_dir: str, lob: str = "COM", s: ReportSettings = DEFAULT) -> DataFrame:
    """EP table of one line in portfolio shape: dated events, OEP rate rounded, AEP rate not."""
    losses = tables.gu(spark, data_dir).where(F.col("LobName") == lob)
    ep = ep_table(losses, [], s.periods, s.return_periods, dated=True,
                  rate_decimals={"OEP": s.rate_decimals, "AEP": None}, selection="per_curve", keep_pos=True)
    return sort_bounded(ep, ep_type_order(), "pos").drop("pos")


def _full_curve(spark: SparkSession, data_dir: str, basis: str, s: ReportSettings) -> DataFrame:
    losses = listed_lines(tables.gu(spark, data_dir), s.lob_names)
    periods = period_losses(event_losses(losses, ["LobName"], dated=False), ["LobName"])
    periods = periods.select("LobName", "PeriodId", F.col(basis).alias("L"))
    return exceedance_curve(periods, ["LobName"], s.periods, rate_decimals=None, tail_decimals=6, rate_times_rank=True)


def full_oep_curve(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Every period of each line's ground-up OEP curve with rate, RP and the TCE terms."""
    c = _full_curve(spark, data_dir, "OEP", s)
    return c.select(
        "LobName", F.col("k").cast("bigint").alias("Rank"), "PeriodId", F.col("L").alias("Max_Loss"),
        F.lit(1.0 / s.periods).alias("rate"), F.col("c").alias("cumrate"), F.col("RP").alias("RPs"),
        F.col("t").alias("TCE_OEP_1"), F.col("tail").alias("TCE_OEP_2"), F.col("TCE").alias("TCE_OEP_Final"),
    )


def full_aep_curve(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Every period of each line's ground-up AEP curve with rate, RP and the TCE terms."""
    c = _full_curve(spark, data_dir, "AEP", s)
    return c.select(
        "LobName", F.col("k").cast("bigint").alias("Rank"), "PeriodId", F.col("L").alias("S_Sum_Loss"),
        F.lit(1.0 / s.periods).alias("rate"), F.col("c").alias("cumrate"), F.col("RP").alias("RPs"),
        F.col("t").alias("TCE_AEP_1"), F.col("tail").alias("TCE_AEP_2"), F.col("TCE").alias("TCE_AEP_Final"),
    )


def ep_by_peril(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Ground-up EP table per peril as written (null a group), all lines together."""
    ep = ep_table(tables.gu(spark, data_dir), ["Peril"], s.periods, s.return_periods, dated=True,
                  rate_decimals=s.rate_decimals, selection="shared", keep_pos=True)
    return ep.orderBy("Peril", ep_type_order(), "pos").drop("pos")


def sample_of(period: str = "PeriodId", s: ReportSettings = DEFAULT):
    """Simulation sample 1..samples of a period id, null outside 1..N."""
    p = F.col(period)
    return F.when((p >= 1) & (p <= s.periods), ((p - 1) / F.lit(s.speriod)).cast("bigint") + 1).cast("int")


def ep_by_sample(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Ground-up portfolio OEP and AEP at the targets, each sample on its own (N = periods per sample)."""
    losses = tables.gu(spark, data_dir).withColumn("Sample", sample_of("PeriodId", s)).where(F.col("Sample").isNotNull())
    ep = ep_table(losses, ["Sample"], s.speriod, s.return_periods, dated=True,
                  rate_decimals=s.rate_decimals, selection="shared", keep_pos=True)
    return sort_bounded(ep.where(F.col("EPType").isin("OEP", "AEP")), "Sample", ep_type_order(), "pos").drop("pos")


def ep_convergence(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT,
                   targets: tuple[float, ...] = (1000, 250, 100)) -> DataFrame:
    """Portfolio AEP at chosen targets as samples are added one by one (s = 1..samples, N = s * speriod).

    Period totals are computed once; each period then joins every cumulative
    run that includes it, so the expansion happens on at most N period rows.
    """
    gu = with_periods(tables.gu(spark, data_dir))
    periods = gu.where((F.col("PeriodId") >= 1) & (F.col("PeriodId") <= s.periods)) \
        .groupBy("PeriodId").agg(F.coalesce(F.sum("Loss"), F.lit(0.0)).alias("L"))
    first = sample_of("PeriodId", s)
    runs = periods.select(
        "PeriodId", "L", F.explode(F.sequence(first, F.lit(s.samples))).alias("Samples")
    ).withColumn("Samples", F.col("Samples").cast("int")).withColumn("N", F.col("Samples") * F.lit(s.speriod))
    curve = exceedance_curve(runs, ["Samples"], "N", rate_decimals=s.rate_decimals)
    sel = nearest_rows(curve, ["Samples"], targets, carry=("L",))
    w = Window.partitionBy("pos").orderBy("Samples")
    prev = F.lag("L").over(w)
    change = F.when(prev.isNull() | (prev == 0), F.lit(None)).otherwise(F.col("L") / prev - 1)
    return sel.select(
        "Samples", "Target", F.col("L").alias("Loss"), F.col("RP").alias("ReturnPeriod"), change.alias("Change")
    ).transform(lambda d: sort_bounded(d, "Samples", F.desc("Target")))


def xol_layer_ep(spark: SparkSession, data_dir: str, attachment: float = 1_000_000.0, limit: float = 4_000_000.0,
                 s: ReportSettings = DEFAULT) -> DataFrame:
    """Per-occurrence excess-of-loss layer on portfolio events: layer EP at the targets plus layer AAL."""
    ev = event_losses(tables.gu(spark, data_dir), [], dated=True).where(F.col("Loss").isNotNull())
    layer = F.least(F.greatest(F.col("Loss") - F.lit(attachment), F.lit(0.0)), F.lit(limit))
    ev = ev.select("EventId", "PeriodId", "EventDate", layer.alias("Loss"))
    periods = period_losses(ev)
    curve = exceedance_curve(stack_bases(periods), ["Basis"], s.periods, rate_decimals=s.rate_decimals)
    sel = nearest_rows(curve.where(F.col("Basis") == "OEP").drop("Basis"), [], s.return_periods, carry=("L",))
    aep = curve.where(F.col("Basis") == "AEP").select("k", F.col("L").alias("AEP_L"))
    wide = sel.join(aep, "k", "left")
    ep_rows = wide.select(
        "pos",
        F.explode(F.array(
            F.struct(F.lit(1).alias("o"), F.lit("OEP").alias("EPType"), F.col("L").alias("Loss"), F.col("RP").alias("ReturnPeriod")),
            F.struct(F.lit(2).alias("o"), F.lit("AEP").alias("EPType"), F.col("AEP_L").alias("Loss"), F.col("RP").alias("ReturnPeriod")),
        )).alias("r"),
    ).select("pos", "r.o", "r.EPType", "r.Loss", "r.ReturnPeriod")
    aal_row = ev.agg(
        F.lit(99).alias("pos"), F.lit(3).alias("o"), F.lit("AAL").alias("EPType"),
        (F.coalesce(F.sum("Loss"), F.lit(0.0)) / F.lit(float(s.periods))).alias("Loss"),
        F.lit(None).cast("double").alias("ReturnPeriod"),
    )
    return sort_bounded(ep_rows.unionByName(aal_row), "o", "pos").select("EPType", "Loss", "ReturnPeriod")


def lob_diversification(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Diversification benefit per perspective and target: 1 - portfolio OEP / sum of line OEPs."""
    def levels(losses: DataFrame) -> DataFrame:
        events = with_levels(event_losses(losses, ["LobName"], dated=True), s.lob_names)
        ep = ep_table(events, ["Level", "LobName"], s.periods, s.return_periods, dated=True,
                      rate_decimals=s.rate_decimals, selection="shared", keep_pos=True).where(F.col("EPType") == "OEP")
        line = F.col("Level") == "Lob"
        return ep.groupBy("pos").agg(F.coalesce(F.sum(F.when(line, F.col("Loss"))), F.lit(0.0)).alias("SumOfLines"),
                                     F.max(F.when(~line, F.col("Loss"))).alias("Portfolio"))

    target = F.element_at(F.array(*[F.lit(float(t)) for t in s.return_periods]), F.col("pos"))
    sol = F.col("SumOfLines")
    out = tables.per_perspective(spark, data_dir, levels).select(
        "Perspective", target.alias("Target"), "SumOfLines", "Portfolio",
        F.when(sol == 0, F.lit(None)).otherwise(F.lit(1.0) - F.col("Portfolio") / sol).alias("Benefit"))
    return sort_bounded(out, "Perspective", F.desc("Target"))


def lob_tail_contribution(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT,
                          targets: tuple[float, ...] = (1000, 250, 100)) -> DataFrame:
    """Each line's share of the portfolio's worst aggregate years (TVaR allocation) at chosen targets.

    The worst ``max(N/T)`` periods come from a distributed top-k (per-partition
    top-k, then merge), so the selection never sorts all periods in one task;
    its size is bounded by ``N / min(T)`` and it is joined back by broadcast.
    """
    gu = with_periods(tables.gu(spark, data_dir))
    line_periods = gu.groupBy("PeriodId", "LobName").agg(F.sum("Loss").alias("LineLoss"))
    port = line_periods.groupBy("PeriodId").agg(F.sum("LineLoss").alias("PortLoss"))
    kmax = max(int(round(s.periods / t)) for t in targets)
    top = port.orderBy(F.desc_nulls_last("PortLoss"), F.asc("PeriodId")).limit(kmax)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc_nulls_last("PortLoss"), F.asc("PeriodId"))))
    tdf = spark.createDataFrame([(float(t), int(round(s.periods / t))) for t in targets], "ReturnPeriod double, k int")
    chosen = ranked.join(F.broadcast(tdf), F.col("rank") <= F.col("k"))
    tvar = chosen.groupBy("ReturnPeriod", "k").agg((F.coalesce(F.sum("PortLoss"), F.lit(0.0)) / F.col("k")).alias("PortfolioTVaR"))
    # At most sum(N / T) selected periods: a proven bound, so this side is broadcast.
    contrib = line_periods.join(F.broadcast(chosen.select("ReturnPeriod", "k", "PeriodId")), "PeriodId") \
        .groupBy("ReturnPeriod", "k", "LobName").agg((F.sum("LineLoss") / F.col("k")).alias("Contribution")) \
        .where(F.col("Contribution").isNotNull())
    return contrib.join(tvar, ["ReturnPeriod", "k"]).select("ReturnPeriod", "LobName", "Contribution", "PortfolioTVaR") \
        .orderBy(F.desc("ReturnPeriod"), "LobName")


def approx_oep_quantiles(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT,
                         sketch_k: int = 10000, grid_steps: int = 4000) -> DataFrame:
    """Approximate portfolio OEP at the targets from a KLL quantile sketch of period maxima.

    One aggregation builds the mergeable sketch (a partial sketch per task,
    merged after the shuffle). The sketch is probed once at a fixed grid of
    normalized ranks; each target then takes the probe nearest to its rank,
    which depends on the period count read from the same sketch. Rank error
    stays well under 0.1% of the number of periods.
    """
    periods = period_losses(event_losses(tables.gu(spark, data_dir), [], dated=True)).where(F.col("OEP").isNotNull())
    sk = periods.agg(F.kll_sketch_agg_double("OEP", sketch_k).alias("sk"))
    grid = F.array(*[F.lit(i / grid_steps) for i in range(grid_steps + 1)])
    probes = sk.select(F.kll_sketch_get_n_double("sk").alias("n"), F.kll_sketch_get_quantile_double("sk", grid).alias("q"))
    n = F.col("n")
    rows = []
    for t in s.return_periods:
        k = F.least(n, F.greatest(F.lit(1), F.round(F.lit(s.periods / t)).cast("bigint")))
        # Descending rank k sits at ascending normalized rank (m - k + 1) / m.
        rank = (n - k + F.lit(1)).cast("double") / n.cast("double")
        idx = F.round(rank * F.lit(grid_steps)).cast("int") + F.lit(1)
        rows.append(F.struct(F.lit(float(t)).alias("Target"), F.element_at("q", idx).alias("Loss")))
    return probes.where(n > 0).select(F.explode(F.array(*rows)).alias("r")).select("r.Target", "r.Loss")


def ep_precision_check(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Largest relative difference between the double and the decimal EP tables, per line and EP type."""
    gu = tables.gu(spark, data_dir)
    left = ep_table(listed_lines(gu, s.lob_names), ["LobName"], s.periods, s.return_periods, dated=False,
                    rate_decimals=None, selection="per_curve", keep_pos=True)
    right = ep_decimal_from(gu, s).select("LobName", "EPType", "pos",
                                          F.col("Loss").cast("double").alias("RLoss"),
                                          F.col("ReturnPeriod").cast("double").alias("RRP"),
                                          F.col("Loss").alias("RLossD"))
    pairs = left.join(right, ["LobName", "EPType", "pos"])
    # The first-rank TCE is null on the left and equal to the loss on the right.
    pairs = pairs.where(~(F.col("EPType").startswith("TCE") & F.col("Loss").isNull() & F.col("RLoss").isNotNull()))

    def rel(lcol: str, rcol: str):
        diff = F.abs(F.col(lcol) - F.col(rcol))
        return F.when(F.col(rcol) == 0, F.when(diff == 0, F.lit(0.0)).otherwise(F.lit(float("inf")))).otherwise(diff / F.abs(F.col(rcol)))

    return pairs.groupBy("LobName", "EPType").agg(
        F.count("*").alias("Pairs"),
        F.max(F.greatest(rel("Loss", "RLoss"), rel("ReturnPeriod", "RRP"))).alias("MaxRelDiff"),
    )


def event_return_periods(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """The event behind each rank of the ground-up portfolio OEP curve, with its return period.

    Each period's largest event occurrence (dated key; ties to the smallest
    EventId, then EventDate) is found by a map-side-combined ``min`` per
    period, so no period's events are gathered into one task; the curve then
    ranks at most N periods. Periods whose losses are all null rank last with
    no event.
    """
    ev = event_losses(tables.gu(spark, data_dir), [], dated=True)
    per = ev.groupBy("PeriodId").agg(
        F.max("Loss").alias("L"),
        F.min(F.when(F.col("Loss").isNotNull(), F.struct((-F.col("Loss")).alias("neg"), "EventId", "EventDate"))).alias("top"),
    )
    curve = exceedance_curve(per.select("PeriodId", "L", "top").repartition(1), [], s.periods, rate_decimals=s.rate_decimals)
    return curve.select(
        F.col("k").cast("bigint").alias("Rank"), "PeriodId", F.col("top.EventId").alias("EventId"),
        F.col("top.EventDate").alias("EventDate"), F.col("L").alias("Loss"), F.col("RP").alias("ReturnPeriod"),
    )


def renewal_terms_report(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2024, 2025), s: ReportSettings = DEFAULT) -> DataFrame:
    """Gross AAL, OEP and AEP of the portfolio under the policy terms of each year, to judge a renewal.

    A loss row counts for a year if its location has terms in it: the deductible comes off first, then the
    limit applies, then the share. Missing terms values mean no deductible, no limit and the whole share.
    Loss rows are joined once with their location's terms and summed into events with a column for each year.
    """
    plain = lambda c: F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)
    terms = spark.read.parquet(tables.table_path(data_dir, "policy_terms")).where(F.col("TermsYear").isin(list(years)))
    terms = terms.select(F.col("LOCNUM").alias("LocationId"), "TermsYear", plain("Deductible"), plain("LimitAmount"), plain("Share")).distinct()
    own = terms.groupBy("LocationId").agg(F.collect_list(F.struct("TermsYear", "Deductible", "LimitAmount", "Share")).alias("terms"))

    def gross(year: int):
        def add(total, t):
            over = F.greatest(F.col("Loss") - F.coalesce(t["Deductible"], F.lit(0.0)), F.lit(0.0))
            return F.coalesce(total, F.lit(0.0)) + F.least(over, t["LimitAmount"]) * F.coalesce(t["Share"], F.lit(1.0))

        return F.aggregate(F.filter("terms", lambda t: t["TermsYear"] == year), F.lit(None).cast("double"), add)

    losses = tables.gu(spark, data_dir).where(F.col("Loss").isNotNull()).join(own, "LocationId")
    events = losses.groupBy(*event_keys()).agg(*[F.sum(gross(y)).alias(str(y)) for y in years])
    each = F.explode(F.array(*[F.struct(F.lit(y).alias("TermsYear"), F.col(str(y)).alias("Loss")) for y in years])).alias("y")
    aal = events.agg(*[F.coalesce(F.sum(str(y)), F.lit(0.0)).alias(str(y)) for y in years]).select(each).select(
        "y.TermsYear", F.lit("AAL").alias("EPType"), (F.col("y.Loss") / F.lit(float(s.periods))).alias("Loss"), F.lit(None).cast("double").alias("ReturnPeriod"))
    yearly = events.select(*event_keys(), each).select(*event_keys(), "y.*").where(F.col("Loss").isNotNull())
    periods = period_losses(with_periods(yearly), ["TermsYear"])
    curve = exceedance_curve(stack_bases(periods, ["TermsYear"]), ["TermsYear", "Basis"], s.periods, rate_decimals=None)
    ep = nearest_rows(curve, ["TermsYear", "Basis"], s.return_periods, carry=("L",))
    ep = ep.select("TermsYear", F.col("Basis").alias("EPType"), F.col("L").alias("Loss"), F.col("RP").alias("ReturnPeriod"))
    return sort_bounded(aal.unionByName(ep), "TermsYear", F.array_position(F.array(*map(F.lit, ("AAL", "OEP", "AEP"))), F.col("EPType")), F.desc("ReturnPeriod"))


def per_risk_loss_curve(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Gross losses to single locations, ranked, with their yearly frequency and the yearly cost above each of them.

    Prices a cover for each risk: the cost of a layer is the difference of ``ExcessCost`` at its two ends.
    """
    losses = with_periods(tables.gr(spark, data_dir)).groupBy("LocationName", "EventId", "PeriodId", "EventDate").agg(stable_sum("Loss").alias("Loss"))
    n = F.lit(float(s.periods))
    ranks = ranked(losses.where("Loss > 0"), [], lambda k, loss, after: (loss - after) * k / n, ["LocationName", "EventId", "PeriodId", "EventDate"], "Loss")
    return ranks.select(F.col("k").alias("Rank"), "LocationName", "EventId", "PeriodId", "EventDate", "Loss",
                        (F.col("k") / n).alias("Frequency"), F.coalesce("S", F.lit(0.0)).alias("ExcessCost"))


def _period_maxima(losses: DataFrame, s: ReportSettings) -> DataFrame:
    """Each period's largest event loss in cents' precision, and its return period; equal maxima share one."""
    events = losses.groupBy("EventId", "PeriodId", "EventDate").agg(F.round(exact_sum("Loss"), 2).cast("decimal(38,2)").alias("Loss"))
    maxima = events.groupBy("PeriodId").agg(F.max("Loss").alias("Loss")).where("Loss is not null")
    ranks = ranked(maxima, [], lambda k, loss, after: F.lit(0), ["PeriodId"], "Loss")
    return ranks.select("PeriodId", "Loss", (F.lit(float(s.periods)) / F.min("k").over(Window.partitionBy("Loss"))).alias("ReturnPeriod"))


def ext_curve_comparison(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """The return period that the outside system and we give to each of its period maxima.

    Ours is that of our period maximum nearest to it, so the rows show where the two curves part.
    """
    outside = tables.external(spark, data_dir).distinct().withColumn("EventDate", to_millis("EventDate"))
    own = _period_maxima(with_periods(tables.gu(spark, data_dir)), s).select("Loss", "ReturnPeriod").distinct()
    found = nearest(_period_maxima(outside, s), own, "Loss", ["ReturnPeriod"])
    return found.select("PeriodId", F.col("Loss").alias("OutsideLoss"), F.col("ReturnPeriod").alias("OutsideReturnPeriod"),
                        F.col("match.Loss").alias("OwnLoss"), F.col("match.ReturnPeriod").alias("OwnReturnPeriod"))
