"""Exceedance-probability curves and return-period selection.

A curve is one group's period losses ranked from largest to smallest. With
``N`` simulated periods, rank ``k`` has cumulative rate ``c = k/N`` (optionally
rounded half-even), return period ``RP = 1/c``, and tail conditional
expectation

    TCE[k] = L[k] + RP[k] * sum_{j<k} (L[j] - L[j+1]) * (c[j] + c[j+1]) / 2

which is null at ``k = 1`` by default. A curve holds at most one row per
simulated period, so a window partition (one group, both bases) is bounded by
``2N`` rows whatever the input size; the heavy lifting (location rows to event
losses) happens in the aggregations before it.

Selection picks, for each target return period, the curve row whose RP is
nearest (ties to the smaller rank), or keeps the rows whose RP equals a
target. Neither pairs every row with every target: each row emits only the
targets it brackets, so the output stays at a few rows per target.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilscope.functions.columns import round_half_even
from perilscope.settings import EP_TYPES, RETURN_PERIODS


def curve_rates(k: Column, n_periods: int | str, decimals: int | None, multiply: bool = False) -> Column:
    """Cumulative rate of the rank ``k``."""
    n = F.col(n_periods).cast("double") if isinstance(n_periods, str) else F.lit(float(n_periods))
    c = k.cast("double") * (F.lit(1.0) / n) if multiply else k.cast("double") / n
    return round_half_even(c, decimals) if decimals is not None else c


def exceedance_curve(
    periods: DataFrame,
    keys: Sequence[str],
    n_periods: int | str,
    rate_decimals: int | None | Mapping[str, int | None] = 6,
    first_tce: str = "null",
    tail_decimals: int | None = None,
    rate_times_rank: bool = False,
) -> DataFrame:
    """Rank, rate, return period and TCE for every row of every curve.

    ``periods`` has ``keys..., PeriodId, L``; each distinct ``keys`` value is
    one curve (put the basis in ``keys`` to rank OEP and AEP together).
    ``rate_decimals`` may map a ``Basis`` value to its own rounding.
    ``first_tce`` is ``"null"`` or ``"loss"`` (TCE at rank 1 equals the loss).
    ``tail_decimals`` rounds the tail term ``RP * sum`` (full-curve exports).
    ``n_periods`` may name a column when curves differ in length of simulation.
    ``rate_times_rank`` computes ``c`` as ``k * (1/N)`` instead of ``k / N``.

    Output: the input columns plus ``k, c, RP, t, S, tail, TCE``.
    """
    w = Window.partitionBy(*keys).orderBy(*curve_order())
    k = F.row_number().over(w)
    df = periods.select("*", k.alias("k"))
    if isinstance(rate_decimals, Mapping):
        c = F.lit(None).cast("double")
        c_next = F.lit(None).cast("double")
        for basis, dec in rate_decimals.items():
            c = F.when(F.col("Basis") == basis, curve_rates(F.col("k"), n_periods, dec, rate_times_rank)).otherwise(c)
            c_next = F.when(F.col("Basis") == basis, curve_rates(F.col("k") + 1, n_periods, dec, rate_times_rank)).otherwise(c_next)
    else:
        c = curve_rates(F.col("k"), n_periods, rate_decimals, rate_times_rank)
        c_next = curve_rates(F.col("k") + 1, n_periods, rate_decimals, rate_times_rank)
    df = df.withColumn("c", c).withColumn("c_next", c_next)
    df = df.withColumn("RP", F.try_divide(F.lit(1.0), F.col("c")))
    t = (F.col("L") - F.lead("L").over(w)) * (F.col("c") + F.col("c_next")) * F.lit(0.5)
    df = df.withColumn("t", t)
    # Exclusive running sum; the empty frame at k = 1 gives null.
    s = F.sum("t").over(w.rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("S", s)
    tail = F.col("RP") * F.col("S")
    df = df.withColumn("tail", round_half_even(tail, tail_decimals) if tail_decimals is not None else tail)
    tce = F.col("L") + F.col("tail")
    if first_tce == "loss":
        tce = F.when(F.col("k") == 1, F.col("L")).otherwise(tce)
    return df.withColumn("TCE", tce).drop("c_next")


def _targets_array(targets: Sequence[float]) -> Column:
    return F.array(*[F.struct(F.lit(i + 1).alias("pos"), F.lit(float(t)).alias("T")) for i, t in enumerate(targets)])


def nearest_rows(
    curve: DataFrame,
    keys: Sequence[str],
    targets: Sequence[float] = RETURN_PERIODS,
    carry: Sequence[str] = ("L", "TCE", "PeriodId"),
    order: Sequence[Column] | None = None,
    stride: int = 1,
    only: Column | None = None,
) -> DataFrame:
    """For each curve and target, the row with the least ``|RP - target|``; ties go to the smaller rank.

    Only the rows that bracket a target emit it: the last row above the
    target (represented by the first row of its equal-RP run) and the first row
    at or below it. A target beyond either end lands on the end row. Rows with
    a null RP are never chosen.

    ``order`` defaults to the rank ``k``; pass the curve's own window order to
    reuse its sort. With ``stride`` > 1 the curve rows of interest sit every
    ``stride`` rows (interleaved with other rows) and ``only`` marks them.

    Output: ``keys..., pos, Target, k, RP, carry...``.
    """
    w = Window.partitionBy(*keys).orderBy(*(order if order is not None else [F.col("k")]))
    mine = only if only is not None else F.lit(True)
    prev_rp = F.lag("RP", stride).over(w)
    next_rp = F.lead("RP", stride).over(w)
    df = curve.select("*", prev_rp.alias("prev_rp"), next_rp.alias("next_rp"), mine.alias("_mine"))
    run_start = F.col("_mine") & (F.col("prev_rp").isNull() | (F.col("prev_rp") != F.col("RP")))
    start = F.struct(F.col("k").alias("k"), *[F.col(c).alias(c) for c in carry])
    first_of_run = F.last(F.when(run_start, start), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    df = df.withColumn("run", first_of_run).where(F.col("_mine"))

    def brackets(x: Column) -> Column:
        t = x["T"]
        rp = F.col("RP")
        below = (rp <= t) & (F.col("prev_rp").isNull() | (F.col("prev_rp") > t))
        above = (rp > t) & (F.col("next_rp").isNull() | (F.col("next_rp") <= t))
        return F.col("RP").isNotNull() & (below | above)

    cand = df.select(
        *keys,
        "RP",
        F.col("run"),
        F.struct(F.col("k").alias("k"), *[F.col(c).alias(c) for c in carry]).alias("own"),
        F.explode(F.filter(_targets_array(targets), brackets)).alias("tg"),
    )
    # The row at or below the target is itself the first row of its run.
    chosen_row = F.when(F.col("RP") <= F.col("tg.T"), F.col("own")).otherwise(F.col("run"))
    cand = cand.select(
        *keys,
        F.col("tg.pos").alias("pos"),
        F.col("tg.T").alias("Target"),
        F.struct(
            F.abs(F.col("RP") - F.col("tg.T")).alias("dist"),
            chosen_row["k"].alias("k"),
            F.col("RP").alias("RP"),
            *[chosen_row[c].alias(c) for c in carry],
        ).alias("best"),
    )
    best = cand.groupBy(*keys, "pos", "Target").agg(F.min("best").alias("best"))
    return best.select(*keys, "pos", "Target", "best.k", "best.RP", *[F.col("best." + c).alias(c) for c in carry])


def curve_order() -> list[Column]:
    """The rank order of a curve: loss descending (nulls last), then period."""
    return [F.desc_nulls_last("L"), F.asc("PeriodId")]


def paired_bases(curve: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[Column]]:
    """Put each OEP row next to the AEP row of the same rank.

    With the curve partitioned by ``by`` only (both bases in one partition),
    a window ordered by rank and basis interleaves AEP and OEP rows; the AEP
    values at an OEP row's rank are one row back. Returns the curve with
    ``AEP_L``, ``AEP_TCE`` and ``AEP_RP`` on every row, and the window order.
    """
    order = [F.col("k"), F.col("Basis")]
    w = Window.partitionBy(*by).orderBy(*order)
    paired = curve.select(
        *by, "Basis", "k", "PeriodId", "L", "TCE", "RP",
        F.lag("L").over(w).alias("AEP_L"), F.lag("TCE").over(w).alias("AEP_TCE"), F.lag("RP").over(w).alias("AEP_RP"),
    )
    return paired, order


def exact_rows(curve: DataFrame, targets: Sequence[float] = RETURN_PERIODS, decimals: int = 8) -> DataFrame:
    """Curve rows whose RP, rounded to ``decimals`` places, equals a target (no row for a missed target)."""
    return curve.where(F.round(F.col("RP"), decimals).isin([float(t) for t in targets]))


def ep_type_order(c: str | Column = "EPType") -> Column:
    """Report order of EP types: OEP, AEP, TCE-OEP, TCE-AEP."""
    col = F.col(c) if isinstance(c, str) else c
    return F.array_position(F.array(*[F.lit(t) for t in EP_TYPES]), col)


def emit_ep_rows(selected: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot one row per target (OEP_L, OEP_TCE, OEP_RP, AEP_L, AEP_TCE, AEP_RP) into four EP rows."""
    rows = F.explode(
        F.array(
            F.struct(F.lit("OEP").alias("EPType"), F.col("OEP_L").alias("Loss"), F.col("OEP_RP").alias("ReturnPeriod")),
            F.struct(F.lit("AEP").alias("EPType"), F.col("AEP_L").alias("Loss"), F.col("AEP_RP").alias("ReturnPeriod")),
            F.struct(F.lit("TCE-OEP").alias("EPType"), F.col("OEP_TCE").alias("Loss"), F.col("OEP_RP").alias("ReturnPeriod")),
            F.struct(F.lit("TCE-AEP").alias("EPType"), F.col("AEP_TCE").alias("Loss"), F.col("AEP_RP").alias("ReturnPeriod")),
        )
    )
    return selected.select(*keys, *extra, "pos", rows.alias("r")).select(*keys, *extra, "pos", "r.EPType", "r.Loss", "r.ReturnPeriod")


def exceedance_curve_decimal(periods: DataFrame, keys: Sequence[str], n_periods: int) -> DataFrame:
    """The unrounded-rate curve in exact decimal arithmetic, TCE at rank 1 equal to the loss.

    With ``c = k/N`` the terms of the tail sum telescope: with ``T[k]`` the sum of the ``k`` largest losses,
    ``TCE[k] = (2 T[k] + L[1] - L[k]) / (2k)``. The running sum is exact, and only the division rounds (at 18 places).
    ``RP = N/k`` is divided at 27 places. Losses keep 18 decimals and may add up to 10^18.
    Both are returned as decimal(38,18); ``RP`` also stays a double (``RPd``) for selection.
    """
    w = Window.partitionBy(*keys).orderBy(F.desc_nulls_last("L"), F.asc("PeriodId"))
    df = periods.select(*keys, "PeriodId", F.col("L").cast("decimal(36,18)").alias("L"), F.row_number().over(w).alias("k"))
    kd = F.col("k").cast("decimal(11,0)")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("total", F.sum("L").over(running).cast("decimal(36,18)")).withColumn("largest", F.first("L").over(running))
    twice = (F.col("total") + F.col("total")) + (F.col("largest") - F.col("L"))
    tce = twice / (kd * F.lit(2)).cast("decimal(11,0)")
    rp = F.lit(n_periods).cast("decimal(29,18)") / kd
    return df.select(
        *keys,
        "k",
        "PeriodId",
        F.col("L").cast("decimal(38,18)").alias("L"),
        F.try_divide(F.lit(float(n_periods)), F.col("k").cast("double")).alias("RP"),
        rp.cast("decimal(38,18)").alias("RPd"),
        tce.cast("decimal(38,18)").alias("TCE"),
    )
