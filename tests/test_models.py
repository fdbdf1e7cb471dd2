"""Bootstrap, ratio model and anomaly flags against brute force or held-out accuracy."""

import math

import numpy as np
import xxhash
from pyspark.sql import functions as F

from perilscope.plans import tables
from perilscope.plans.model_reports import (
    bootstrap_aal,
    fit_ratio_model,
    estimate_missing_gross,
    gross_ratio_accuracy,
    gross_ratio_model,
    loss_anomaly_flags,
    predict_ratio,
    ratio_training_rows,
    uniform_hash,
)
from perilscope.schemas import COVERAGE_COLUMNS

MASK = (1 << 64) - 1


def _signed(h):
    return h - (1 << 64) if h >= (1 << 63) else h


def spark_xxhash64(period: int, b: int, seed_literal: int = 42) -> int:
    """Spark's xxhash64(long, int, int) with its default seed 42, replayed with the xxhash package."""
    h = 42
    h = xxhash.xxh64_intdigest(period.to_bytes(8, "little", signed=True), seed=h & MASK)
    h = xxhash.xxh64_intdigest(b.to_bytes(4, "little", signed=True), seed=h)
    h = xxhash.xxh64_intdigest(seed_literal.to_bytes(4, "little", signed=True), seed=h)
    return _signed(h)


def poisson1(u: float) -> int:
    cdf, k = 0.0, 0
    while k <= 10:
        cdf += math.exp(-1.0) / math.factorial(k)
        if u < cdf:
            return k
        k += 1
    return 11


def test_uniform_hash_matches_replay(spark):
    df = spark.createDataFrame([(p, b) for p in (1, 7, 250000) for b in (1, 2, 999)], "p long, b int")
    got = {(r["p"], r["b"]): r["u"] for r in df.select("p", "b", uniform_hash(F.col("p"), F.col("b")).alias("u")).collect()}
    for (p, b), u in got.items():
        assert u == (spark_xxhash64(p, b) % (1 << 53)) / float(1 << 53)


def test_bootstrap_matches_brute_force(spark):
    # Made-up period losses: 40 periods out of N = 100, some with null or zero loss.
    rng = np.random.default_rng(3)
    rows = [(int(p), float(v) if i % 7 else None) for i, (p, v) in enumerate(zip(rng.choice(100, 40, replace=False) + 1, rng.gamma(2.0, 500.0, 40)))]
    losses = spark.createDataFrame([(p, v) for p, v in rows], "PeriodId long, Loss double")
    got = bootstrap_aal(losses, 100, replicates=50, confidence=0.9).first()
    per = {p: (v or 0.0) for p, v in rows}
    reps = []
    for b in range(1, 51):
        reps.append(sum(poisson1((spark_xxhash64(p, b) % (1 << 53)) / float(1 << 53)) * v for p, v in per.items()) / 100)
    assert got["Replicates"] == 50
    assert math.isclose(got["AAL"], sum(per.values()) / 100, rel_tol=1e-12)
    assert math.isclose(got["StdError"], float(np.std(reps, ddof=1)), rel_tol=1e-9)
    assert math.isclose(got["Lower"], float(np.percentile(reps, 5)), rel_tol=1e-9)
    assert math.isclose(got["Upper"], float(np.percentile(reps, 95)), rel_tol=1e-9)


def test_ratio_model_beats_baseline_on_held_out_events(spark, small_dir):
    out = gross_ratio_accuracy(spark, small_dir).agg(
        (F.sum(F.col("MeanAbsError") * F.col("TestRows")) / F.sum("TestRows")).alias("m"),
        (F.sum(F.col("BaselineMeanAbsError") * F.col("TestRows")) / F.sum("TestRows")).alias("b"),
    ).first()
    assert out["m"] < out["b"]


def test_estimates_of_removed_gross_output_beat_the_mean_ratio(spark, small_dir):
    gu, gr, locations = (t(spark, small_dir) for t in (tables.gu, tables.gr, tables.locations))
    removed = F.pmod(F.xxhash64("EventId"), F.lit(3)) == 0
    found = estimate_missing_gross(spark, gu, gr.where(~removed), locations)
    known = ratio_training_rows(gu, gr, locations)
    mean = known.where(~removed).agg(F.avg("Ratio")).first()[0]
    keys = ["LocationId", "EventId", "PeriodId", "EventDate", "LobName", "Peril"]
    true = known.where(removed).select(*keys, "GU", F.coalesce("GR", F.lit(0.0)).alias("GR"), "Ratio")
    assert found.where(removed).count() == true.count()
    errors = true.join(found, keys).agg(F.avg(F.abs(F.col("PredictedRatio") - F.col("Ratio"))).alias("model"), F.avg(F.abs(mean - F.col("Ratio"))).alias("mean")).first()
    assert errors["model"] < errors["mean"]


def uninsured_folder(spark, small_dir, folder):
    """The small tables, made up so that no location is insured against any peril."""
    values = [c for columns in COVERAGE_COLUMNS.values() for c in columns]
    tables.locations(spark, small_dir).withColumns({c: F.lit(0.0) for c in values}).write.parquet(f"{folder}/locations.parquet")
    tables.gu(spark, small_dir).write.parquet(f"{folder}/gu_losses.parquet")
    gr = tables.gr(spark, small_dir)
    gr.where(F.pmod(F.xxhash64("EventId"), F.lit(3)) != 0).write.parquet(f"{folder}/gr_losses.parquet")
    return str(folder)


def test_accuracy_covers_losses_at_locations_without_insured_value(spark, small_dir, tmp_path):
    found = gross_ratio_accuracy(spark, uninsured_folder(spark, small_dir, tmp_path)).agg(F.sum("TestRows")).first()[0]
    assert found == gross_ratio_accuracy(spark, small_dir).agg(F.sum("TestRows")).first()[0] > 0


def test_losses_at_locations_without_insured_value_get_estimates(spark, small_dir, tmp_path):
    found = gross_ratio_model(spark, uninsured_folder(spark, small_dir, tmp_path))
    assert found.count() > 0 == found.where("PredictedRatio is null or EstimatedGrossLoss is null").count()


def test_ratio_model_predictions_are_ratios(spark, small_dir):
    rows = ratio_training_rows(tables.gu(spark, small_dir), tables.gr(spark, small_dir), tables.locations(spark, small_dir))
    pred = predict_ratio(fit_ratio_model(rows), rows)
    assert pred.count() == rows.count()
    assert pred.where((F.col("PredictedRatio") < 0) | (F.col("PredictedRatio") > 1) | F.col("PredictedRatio").isNull()).count() == 0


def test_anomaly_flags_match_brute_force(spark, small_dir):
    gu = tables.gu(spark, small_dir).select("LocationId", "EventId", "Peril", "Loss").toPandas()
    loc = tables.locations(spark, small_dir).toPandas()
    gu = gu[gu.LocationId.notna()]
    le = gu.groupby(["LocationId", "EventId", "Peril"], dropna=False)["Loss"].sum(min_count=1).dropna().reset_index()
    med = le.groupby("EventId")["Loss"].agg(lambda s: sorted(s)[math.ceil(len(s) / 2) - 1]).rename("med")
    cnt = le.groupby("EventId")["Loss"].size().rename("n")
    le = le.join(med, on="EventId").join(cnt, on="EventId")
    loc = loc.dropna(subset=["LOCNUM"]).drop_duplicates("LOCNUM").set_index("LOCNUM")
    eq = loc[["EQCV1VAL", "EQCV2VAL", "EQCV3VAL"]].fillna(0).sum(axis=1)
    ws = loc[["WSCV1VAL", "WSCV2VAL", "WSCV3VAL"]].fillna(0).sum(axis=1)
    expected = {}
    for r in le.itertuples():
        known = r.LocationId in loc.index
        tiv = (eq if r.Peril == "EQ" else ws).get(r.LocationId, np.nan)
        if r.Loss < 0:
            f = "negative_loss"
        elif not known:
            f = "unknown_location"
        elif r.Loss > tiv:
            f = "exceeds_value"
        elif r.n >= 5 and r.med > 0 and r.Loss > 50 * r.med:
            f = "footprint_outlier"
        else:
            continue
        expected[(int(r.LocationId), int(r.EventId), r.Peril)] = f
    got = {(r["LocationId"], r["EventId"], r["Peril"]): r["Flag"] for r in loss_anomaly_flags(spark, small_dir).collect()}
    assert got == expected
