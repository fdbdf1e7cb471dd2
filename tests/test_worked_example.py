"""The hand-worked example: 10 simulated periods (5 per sample, 2 samples)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from perilscope.operators import plt as plt_ops
from perilscope.operators import stats as stats_ops
from perilscope.operators.curves import exceedance_curve, nearest_rows
from perilscope.schemas import LOSS_SCHEMA
from perilscope.sources.losses import conform_losses

N = 10


def day(d):
    return dt.datetime(2024, 1, d)


@pytest.fixture(scope="module")
def losses(spark):
    # Made-up losses for the example; Region, Peril and Weight are constant.
    rows = [
        (1, 101, 1, "AUTO", "BE_1", 60.0),
        (1, 101, 1, "AUTO", "BE_2", 40.0),
        (1, 102, 2, "AUTO", "BE_1", 20.0),
        (2, 201, 1, "AUTO", "BE_1", 50.0),
        (2, 201, 2, "AUTO", "BE_1", 30.0),
        (3, 301, 1, "AUTO", "BE_1", 70.0),
        (3, 301, 1, "COM", "BE_3", 45.0),
        (4, 401, 1, "COM", "BE_3", 10.0),
    ]
    ids = {"AUTO": 2, "COM": 3}
    data = [(p, e, day(d), day(d), loss, "EU", "WS", 0.1, ids[lob], lob, loc, int(loc[3:])) for p, e, d, lob, loc, loss in rows]
    return conform_losses(spark.createDataFrame(data, LOSS_SCHEMA))


def curve_values(curve, basis):
    rows = curve.where(F.col("Basis") == basis).orderBy("k").collect()
    return [(r["k"], round(r["RP"], 4), r["L"], None if r["TCE"] is None else round(r["TCE"], 4)) for r in rows]


def test_aal_and_plt(losses):
    aal = {r["LobName"]: r["AAL"] for r in stats_ops.lob_stats(losses, N).collect()}
    assert aal == {"AUTO": 27.0, "COM": 5.5}
    assert stats_ops.portfolio_stats(losses, N).first()["AAL"] == 32.5
    lob = plt_ops.plt_by_lob(losses)
    port = plt_ops.plt_portfolio(losses)
    assert lob.count() == 7 and port.count() == 6
    assert lob.agg(F.sum("Loss")).first()[0] == 325.0 == port.agg(F.sum("Loss")).first()[0]


def test_rounded_rate_distorts_return_period(spark):
    # Made-up curve of 5 periods with N = 30000, where k/N is not a whole number of millionths.
    periods = spark.createDataFrame([(i, float(100 - i)) for i in range(1, 6)], "PeriodId long, L double")
    c = exceedance_curve(periods, [], 30000, rate_decimals=6).orderBy("k").collect()
    assert c[0]["c"] == pytest.approx(0.000033)
    assert c[0]["RP"] == pytest.approx(1 / 0.000033)


def test_first_rate_rounding_to_zero_is_never_selected(spark):
    # Made-up curve with N = 3,000,000: the first rate rounds to 0 and its RP is null.
    periods = spark.createDataFrame([(i, float(1000 - i)) for i in range(1, 8)], "PeriodId long, L double")
    c = exceedance_curve(periods, [], 3_000_000, rate_decimals=6)
    rows = c.orderBy("k").collect()
    assert rows[0]["RP"] is None
    sel = nearest_rows(c, [], [10_000_000, 2], carry=("L",)).collect()
    assert all(r["k"] >= 2 for r in sel)


def test_full_curve_rate_is_rank_times_rate(spark):
    # Made-up curve: cumrate must be k * (1/N) exactly as floating point computes it, not k / N.
    periods = spark.createDataFrame([(i, float(1000 - i)) for i in range(1, 40)], "PeriodId long, L double")
    rows = exceedance_curve(periods, [], 250000, rate_decimals=None, rate_times_rank=True).orderBy("k").collect()
    assert all(r["c"] == r["k"] * (1 / 250000) for r in rows)
    assert any(r["k"] * (1 / 250000) != r["k"] / 250000 for r in rows)
