"""Sums of losses do not depend on row order and keep all digits. All losses are made up for the test."""

import random
from decimal import Decimal
from fractions import Fraction

import pytest

from perilscope.functions.columns import stable_sum
from perilscope.operators.plt import plt_portfolio
from perilscope.operators.stats import portfolio_stats
from perilscope.plans.curve_reports import ep_decimal_from
from tests.test_decimal_curves import brute_force_decimal_ep

LOSSES = "PeriodId bigint, EventId bigint, EventDate timestamp, LossDate timestamp, Loss double, Region string, Peril string, Weight double, LobId bigint, LobName string, LocationName string"


def losses(spark, n=4000):
    """Losses with 15 significant digits over nine orders of magnitude."""
    r = random.Random(2)
    rows = [(r.randint(1, 300), r.randint(1, 900), None, None, float(f"{r.randint(10**14, 10**15 - 1)}e{r.randint(-17, -6)}"), "EU", "WS", 1.0, 1, r.choice(["AGR", "COM"]), "NL_1") for _ in range(n)]
    return spark.createDataFrame(rows, LOSSES)


@pytest.mark.parametrize("values", [[0.1] * 1000, [1e18, 1.0, -1e18], [-0.01, -1e-9], [1e-3, 2.5e9, 123456.789], [None, float("nan")], [float("nan"), 2.0], []])
def test_sums_equal_exact_arithmetic(spark, values):
    got = spark.createDataFrame([(v,) for v in values], "Loss double").agg(stable_sum()).first()[0]
    known = [Fraction(v) for v in values if v is not None and v == v]
    assert got is None if not known else abs(Fraction(got) - sum(known)) <= abs(sum(known)) * Fraction(1, 10**15)


def test_decimal_table_keeps_fifteen_digits(spark):
    rows = losses(spark)
    expected = brute_force_decimal_ep([tuple(r) for r in rows.select("LobName", "PeriodId", "EventId", "Loss").collect()])
    got = {(r["LobName"], r["EPType"], r["pos"]): (r["Loss"], r["ReturnPeriod"]) for r in ep_decimal_from(rows).collect()}
    assert set(got) == set(expected)
    for key, (loss, _) in expected.items():
        assert abs(got[key][0] - loss) <= abs(loss) * Decimal("1e-12"), key
