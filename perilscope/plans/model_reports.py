"""Statistical extensions of the loss reports: bootstrap interval of the AAL,
a gross-to-ground-up ratio model, and plausibility flags on location losses.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.operators.events import with_periods
from perilscope.plans import tables
from perilscope.schemas import COVERAGE_COLUMNS
from perilscope.session import new_folder
from perilscope.settings import ReportSettings

DEFAULT = ReportSettings()


def _poisson1(u: Column, max_k: int = 10) -> Column:
    """Inverse CDF of a Poisson(1) draw from a uniform ``u`` in [0, 1)."""
    expr = None
    cdf = 0.0
    for k in range(max_k + 1):
        cdf += math.exp(-1.0) / math.factorial(k)
        expr = F.when(u < F.lit(cdf), F.lit(k)) if expr is None else expr.when(u < F.lit(cdf), F.lit(k))
    return expr.otherwise(F.lit(max_k + 1))


def uniform_hash(*cols: Column, seed: int = 42) -> Column:
    """A deterministic uniform draw in [0, 1) from the 64-bit hash of the given columns."""
    h = F.xxhash64(*cols, F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def bootstrap_aal(losses: DataFrame, n_periods: int, replicates: int = 1000, confidence: float = 0.95, seed: int = 42) -> DataFrame:
    """Poisson bootstrap of the portfolio AAL over simulated periods.

    Each period gets an independent Poisson(1) weight per replicate, drawn by
    hashing (period, replicate, seed), so the resample is reproducible and
    needs no shuffle of raw rows. Work is on period totals only (at most ``N``
    rows); each task folds its replicate sums map-side, so only ``replicates``
    partial rows per task cross the shuffle. Periods without loss add 0 to
    every replicate, so they need no rows.
    """
    periods = with_periods(losses).groupBy("PeriodId").agg(F.coalesce(F.sum("Loss"), F.lit(0.0)).alias("L"))
    reps = periods.select("PeriodId", "L", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("b"))
    w = _poisson1(uniform_hash(F.col("PeriodId"), F.col("b"), seed=seed))
    sums = reps.groupBy("b").agg((F.sum(w * F.col("L")) / F.lit(float(n_periods))).alias("aal"))
    alpha = (1.0 - confidence) / 2.0
    point = periods.agg((F.coalesce(F.sum("L"), F.lit(0.0)) / F.lit(float(n_periods))).alias("AAL"))
    dist = sums.agg(
        F.count("*").cast("int").alias("Replicates"),
        F.stddev_samp("aal").alias("StdError"),
        F.percentile("aal", F.lit(alpha)).alias("Lower"),
        F.percentile("aal", F.lit(1.0 - alpha)).alias("Upper"),
    )
    return point.crossJoin(dist).select(
        "Replicates", F.lit(confidence).alias("Confidence"), "AAL", "StdError", "Lower", "Upper"
    )


def bootstrap_aal_interval(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """95% bootstrap confidence interval of the ground-up portfolio AAL (1000 replicates)."""
    return bootstrap_aal(tables.gu(spark, data_dir), s.periods)


def _location_values(locations: DataFrame) -> DataFrame:
    def tiv(peril: int) -> Column:
        cols = COVERAGE_COLUMNS[peril]
        return F.coalesce(F.col(cols[0]), F.lit(0.0)) + F.coalesce(F.col(cols[1]), F.lit(0.0)) + F.coalesce(F.col(cols[2]), F.lit(0.0))

    return locations.where(F.col("LOCNUM").isNotNull()).groupBy(F.col("LOCNUM").alias("LocationId")).agg(
        F.max(tiv(1)).alias("TIV_EQ"), F.max(tiv(2)).alias("TIV_WS"),
        F.first("BLDGCLASS").alias("BLDGCLASS"), F.first("OCCTYPE").alias("OCCTYPE"),
    )


def _peril_value(peril: Column) -> Column:
    """Insured value exposed to a peril: earthquake values for EQ, windstorm values otherwise."""
    return F.when(peril == "EQ", F.col("TIV_EQ")).otherwise(F.col("TIV_WS"))


def _decade(x: Column) -> Column:
    return F.when(x > 0, F.floor(F.log10(x))).cast("int")


def ratio_training_rows(gu: DataFrame, gr: DataFrame, locations: DataFrame) -> DataFrame:
    """Location-event losses on both perspectives with the gross/ground-up ratio as label.

    Gross rows whose gross loss is 0 are often left out of the gross table, so
    a positive ground-up loss without a gross partner has ratio 0.
    """
    keys = ["LocationId", "EventId", "PeriodId", "EventDate", "LobName", "Peril"]
    both = gu.select(*keys, F.col("Loss").alias("g"), F.lit(None).cast("double").alias("r")).unionByName(
        gr.select(*keys, F.lit(None).cast("double").alias("g"), F.col("Loss").alias("r"))
    ).where(F.col("LocationId").isNotNull())
    kv = both.groupBy(*keys).agg(F.sum("g").alias("GU"), F.sum("r").alias("GR"))
    kv = kv.where(F.col("GU") > 0)
    ratio = F.coalesce(F.col("GR"), F.lit(0.0)) / F.col("GU")
    out = kv.withColumn("Ratio", ratio).join(_location_values(locations), "LocationId", "left")
    return out.withColumn("LossBand", _decade(F.col("GU"))).withColumn(
        "DamageBand", F.coalesce(_decade(F.try_divide(F.col("GU"), _peril_value(F.col("Peril"))) * F.lit(1000.0)), F.lit(-99))
    )


def fit_ratio_model(train: DataFrame, prior_weight: float = 20.0) -> dict[str, DataFrame]:
    """Shrunken mean ratios at three levels: location x peril, attribute cell, peril x line x loss band.

    Each level's mean is pulled toward the next coarser one with weight
    ``prior_weight`` rows, so sparse cells fall back gracefully. Fitting is a
    handful of grouped aggregations.
    """
    glob = train.agg(F.avg("Ratio").alias("g_mean"))
    coarse = train.groupBy("Peril", "LobName", "LossBand").agg(F.sum("Ratio").alias("c_sum"), F.count("*").alias("c_n"))
    cell = train.groupBy("Peril", "LobName", "LossBand", "DamageBand", "BLDGCLASS").agg(
        F.sum("Ratio").alias("a_sum"), F.count("*").alias("a_n"))
    loc = train.groupBy("LocationId", "Peril", "LossBand").agg(F.sum("Ratio").alias("l_sum"), F.count("*").alias("l_n"))
    return {"global": glob, "coarse": coarse, "cell": cell, "location": loc, "prior_weight": prior_weight}


def predict_ratio(model: dict, rows: DataFrame) -> DataFrame:
    """Add ``PredictedRatio`` and ``EstimatedGR`` to location-event rows with GU and attributes."""
    m = float(model["prior_weight"])
    out = rows.crossJoin(F.broadcast(model["global"]))
    # One row for each peril, line and decade of loss: small whatever the number of losses.
    out = out.join(F.broadcast(model["coarse"]), ["Peril", "LobName", "LossBand"], "left")
    out = out.join(model["cell"], ["Peril", "LobName", "LossBand", "DamageBand", "BLDGCLASS"], "left")
    out = out.join(model["location"], ["LocationId", "Peril", "LossBand"], "left")
    c = (F.coalesce(F.col("c_sum"), F.lit(0.0)) + m * F.col("g_mean")) / (F.coalesce(F.col("c_n"), F.lit(0)) + m)
    a = (F.coalesce(F.col("a_sum"), F.lit(0.0)) + m * c) / (F.coalesce(F.col("a_n"), F.lit(0)) + m)
    l_ = (F.coalesce(F.col("l_sum"), F.lit(0.0)) + m * a) / (F.coalesce(F.col("l_n"), F.lit(0)) + m)
    out = out.withColumn("PredictedRatio", l_).withColumn("EstimatedGR", F.col("PredictedRatio") * F.col("GU"))
    return out.drop("g_mean", "c_sum", "c_n", "a_sum", "a_n", "l_sum", "l_n")


def location_event_ratios(spark: SparkSession, gu: DataFrame, gr: DataFrame, locations: DataFrame) -> DataFrame:
    """:func:`ratio_training_rows` with ``EventHasGross``, written once because fitting and estimating read them often."""
    events = gr.select("EventId").distinct().withColumn("_gross", F.lit(True))
    rows = ratio_training_rows(gu, gr, locations).join(events, "EventId", "left")
    rows = rows.withColumn("EventHasGross", F.col("_gross").isNotNull()).drop("_gross")
    folder = new_folder(spark, "location_event_ratios")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def estimate_missing_gross(spark: SparkSession, gu: DataFrame, gr: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimated gross loss of every location, line and occurrence of the events that have no gross output.

    The ratios are learned from the events that have some; a location without
    a gross row in these has a gross loss of 0. Without any gross output the
    estimates are null.
    """
    rows = location_event_ratios(spark, gu, gr, locations)
    found = predict_ratio(fit_ratio_model(rows.where("EventHasGross")), rows.where("not EventHasGross"))
    return found.select("LocationId", "EventId", "PeriodId", "EventDate", "LobName", "Peril", F.col("GU").alias("GroundUpLoss"), "PredictedRatio", F.col("EstimatedGR").alias("EstimatedGrossLoss"))


def gross_ratio_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates of the gross losses of events that the gross table lacks."""
    return estimate_missing_gross(spark, tables.gu(spark, data_dir), tables.gr(spark, data_dir), tables.locations(spark, data_dir))


def gross_ratio_accuracy(spark: SparkSession, data_dir: str, holdout: float = 0.3, seed: int = 7) -> DataFrame:
    """Held-out accuracy of the gross-ratio model per line, against a global-mean baseline.

    Events are split by a hash of EventId, so test rows are events the model
    never saw, at locations it may have seen (the case of gross output missing
    for some events). Reports rows, actual and estimated gross totals, and
    mean absolute ratio error of the model and of the baseline.
    """
    rows = location_event_ratios(spark, tables.gu(spark, data_dir), tables.gr(spark, data_dir), tables.locations(spark, data_dir))
    test_flag = uniform_hash(F.col("EventId"), seed=seed) < F.lit(holdout)
    train = rows.where(~test_flag)
    test = rows.where(test_flag)
    model = fit_ratio_model(train)
    pred = predict_ratio(model, test).crossJoin(F.broadcast(train.agg(F.avg("Ratio").alias("base"))))
    return pred.groupBy("LobName").agg(
        F.count("*").alias("TestRows"),
        F.coalesce(F.sum("GR"), F.lit(0.0)).alias("ActualGR"),
        F.sum("EstimatedGR").alias("EstimatedGR"),
        F.avg(F.abs(F.col("PredictedRatio") - F.col("Ratio"))).alias("MeanAbsError"),
        F.avg(F.abs(F.col("base") - F.col("Ratio"))).alias("BaselineMeanAbsError"),
    )


def loss_anomaly_flags(spark: SparkSession, data_dir: str, footprint_factor: float = 50.0, min_locations: int = 5) -> DataFrame:
    """Location-event losses implausible for the location's value or the event's footprint.

    Flags, first match wins: ``negative_loss``; ``unknown_location`` (no such
    LOCNUM in the exposure file); ``exceeds_value`` (loss above the insured
    value exposed to the peril); ``footprint_outlier`` (more than
    ``footprint_factor`` times the event's median location loss, for events
    hitting at least ``min_locations`` locations). The event median comes from
    a mergeable quantile summary, so a storm hitting a third of all rows
    is summarised map-side rather than gathered into one task.
    """
    gu = tables.gu(spark, data_dir).where(F.col("LocationId").isNotNull())
    loc_ev = gu.groupBy("LocationId", "EventId", "Peril").agg(F.sum("Loss").alias("Loss")).where(F.col("Loss").isNotNull())
    foot = loc_ev.groupBy("EventId").agg(
        F.count("*").alias("EventLocations"), F.percentile_approx("Loss", 0.5, 10000).alias("EventMedianLoss")
    )
    values = _location_values(tables.locations(spark, data_dir))
    out = loc_ev.join(foot, "EventId").join(values, "LocationId", "left")
    tiv = _peril_value(F.col("Peril"))
    flag = (
        F.when(F.col("Loss") < 0, F.lit("negative_loss"))
        .when(F.col("TIV_EQ").isNull(), F.lit("unknown_location"))
        .when(F.col("Loss") > tiv, F.lit("exceeds_value"))
        .when((F.col("EventLocations") >= min_locations) & (F.col("EventMedianLoss") > 0)
              & (F.col("Loss") > F.lit(footprint_factor) * F.col("EventMedianLoss")), F.lit("footprint_outlier"))
    )
    return out.select(
        "LocationId", "EventId", "Peril", "Loss", tiv.alias("TIV"),
        F.when(tiv > 0, F.col("Loss") / tiv).alias("DamageRatio"), "EventLocations", "EventMedianLoss", flag.alias("Flag"),
    ).where(F.col("Flag").isNotNull())
