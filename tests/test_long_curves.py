"""Curves and matches in blocks equal those in one piece. All losses are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from perilscope.operators.curves import exceedance_curve
from perilscope.operators.long_curves import long_exceedance_curve, nearest
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("block", [1, 7, 100_000])
def test_long_curve_equals_the_curve_in_one_task(spark, block):
    r = random.Random(3)
    rows = [(lob, p, None if r.random() < 0.05 else float(r.randint(0, 60))) for lob in ("AGR", None, "COM") for p in range(r.randint(40, 90))]
    periods = spark.createDataFrame([*rows, ("IND", 5, 2.0)], "LobName string, PeriodId bigint, L double").repartition(4)
    columns = ["LobName", "PeriodId", "L", "k", "c", "RP", "S", "tail", "TCE"]
    expected = exceedance_curve(periods, ["LobName"], 250000).select(columns)
    assert_same_rows(long_exceedance_curve(periods, ["LobName"], 250000, block=block).select(columns).collect(), expected.collect())


@pytest.mark.parametrize("block", [3, 100_000])
def test_nearest_equals_a_search_of_all_candidates(spark, block):
    r = random.Random(6)
    targets = [None, 0, 100, *[r.randint(0, 4000) for _ in range(300)]]
    values = sorted({r.randint(0, 4000) for _ in range(120)})
    rows = spark.createDataFrame(list(enumerate(targets)), "id int, x int")
    candidates = spark.createDataFrame([(v, f"n{v}") for v in values], "x int, name string")
    got = {m["id"]: tuple(m["match"]) if m["match"] else None for m in nearest(rows, candidates, "x", ["name"], block).collect()}
    best = {i: None if t is None else min(values, key=lambda v: (abs(v - t), -v)) for i, t in enumerate(targets)}
    assert got == {i: None if v is None else (v, f"n{v}") for i, v in best.items()}
    assert nearest(rows, candidates.limit(0), "x", ["name"]).where(F.col("match").isNotNull()).count() == 0


def test_nearest_folds_each_row_once(spark):
    rows = spark.range(50).withColumn("x", F.col("id"))
    plan = nearest(rows, rows.select("x"), "x", [])._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan
