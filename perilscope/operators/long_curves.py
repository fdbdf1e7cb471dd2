"""Ranks, running sums and nearest matches over orders that are too long for one task.

Rows get their place in the whole order first. Blocks of neighbouring places are then worked on side by side, and small
tables with one row for each block carry on what lies before and behind it: running sums, the next loss, the last
match. No task reads more than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilscope.operators.curves import curve_rates
from perilscope.operators.ordering import number_rows

#: Rows of a block.
BLOCK = 1_000_000


def ranked(losses: DataFrame, keys: Sequence[str], step: Callable[[Column, Column, Column], Column], ties: Sequence[str] = (),
           loss: str = "L", block: int = BLOCK) -> DataFrame:
    """``losses`` with the rank ``k`` in their curve, from the largest loss (nulls last), and ``S``, a sum over larger ranks.

    Each value of ``keys`` is a curve; equal losses are ordered by ``ties``. ``step`` gives the term of a row from its
    rank, its loss and the next loss of the curve (null at the end). ``S`` adds the terms of all rows before a row; it is
    null at the first rank.
    """
    curve = F.struct(F.lit(0), *keys)
    order = [*[F.asc(k) for k in keys], F.desc_nulls_last(loss), *[F.asc(t) for t in ties]]
    placed = number_rows(losses.withColumn("_curve", curve), order, "_at").withColumn("_block", F.expr(f"_at div {block}"))
    parts = placed.groupBy("_curve", "_block").agg(F.min("_at").alias("_from"), F.min_by(loss, "_at").alias("_head"))
    all_parts = Window.partitionBy("_curve").orderBy("_block")
    parts = parts.select("_curve", "_block", F.first("_from").over(all_parts).alias("_from"), F.lead("_head").over(all_parts).alias("_after"))
    own = Window.partitionBy("_curve", "_block").orderBy("_at")
    rows = placed.join(parts, ["_curve", "_block"]).withColumn("k", F.col("_at") - F.col("_from") + 1)
    last = F.lead("_at").over(own).isNull()
    rows = rows.withColumn("_step", step(F.col("k"), F.col(loss), F.when(last, F.col("_after")).otherwise(F.lead(loss).over(own))))
    sums = rows.groupBy("_curve", "_block").agg(F.sum("_step").alias("_sum"))
    sums = sums.select("_curve", "_block", F.sum("_sum").over(all_parts.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.sum("_step").over(own.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_within", within).join(sums, ["_curve", "_block"])
    total = F.when(F.col("_within").isNull(), F.col("_before")).otherwise(F.coalesce("_before", F.lit(0)) + F.col("_within"))
    return rows.select(*losses.columns, "k", total.alias("S"))


def long_exceedance_curve(periods: DataFrame, keys: Sequence[str], n_periods: int, rate_decimals: int | None = 6, block: int = BLOCK) -> DataFrame:
    """The curve of ``curves.exceedance_curve`` (``k, c, RP, S, tail, TCE``) for any number of periods in a group."""

    def trapezoid(k: Column, loss: Column, after: Column) -> Column:
        return (loss - after) * (curve_rates(k, n_periods, rate_decimals) + curve_rates(k + 1, n_periods, rate_decimals)) * F.lit(0.5)

    rows = ranked(periods, keys, trapezoid, ["PeriodId"], block=block)
    rows = rows.withColumn("c", curve_rates(F.col("k"), n_periods, rate_decimals)).withColumn("RP", F.try_divide(F.lit(1.0), "c"))
    return rows.withColumn("tail", F.col("RP") * F.col("S")).withColumn("TCE", F.col("L") + F.col("tail"))


def nearest(rows: DataFrame, candidates: DataFrame, on: str, carry: Sequence[str], block: int = BLOCK) -> DataFrame:
    """``rows`` with ``match``: the ``on`` and ``carry`` columns of the candidate whose ``on`` is nearest.

    Of two equally near candidates the larger counts; without candidates, and for a null ``on``, the match is null. Both
    tables are sorted together once, so the work grows with the sum of their sizes.
    """
    found = F.struct(on, *carry)
    both = rows.select(F.struct(*rows.columns).alias("row"), F.col(on).alias("_x")).unionByName(
        candidates.where(F.col(on).isNotNull()).select(F.col(on).alias("_x"), found.alias("own")), allowMissingColumns=True)
    placed = number_rows(both, [F.asc("_x"), F.col("own").isNull()], "_at").withColumn("_block", F.expr(f"_at div {block}"))
    ends = placed.groupBy("_block").agg(F.max("own").alias("high"), F.min("own").alias("low"))
    # What lies above is read from the end: frames that grow are folded once, frames that shrink anew for each row.
    ends = ends.select("_block", F.max("high").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)).alias("_below"),
                       F.min("low").over(Window.orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)).alias("_above"))
    own = Window.partitionBy("_block")
    below = F.coalesce(F.max("own").over(own.orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)), "_below")
    above = F.coalesce(F.min("own").over(own.orderBy(F.desc("_at")).rowsBetween(Window.unboundedPreceding, 0)), "_above")
    sided = placed.join(ends, "_block").select("row", "_x", below.alias("below"), above.alias("above")).where("row is not null")
    upper = F.col("below").isNull() | (F.col(f"above.{on}") - F.col("_x") <= F.col("_x") - F.col(f"below.{on}"))
    match = F.when(F.col("_x").isNotNull(), F.when(upper & F.col("above").isNotNull(), F.col("above")).otherwise(F.col("below")))
    return sided.select("row.*", match.alias("match"))
