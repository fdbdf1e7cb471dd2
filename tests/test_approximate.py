"""Approximate queries stay within their stated error against brute force."""

import math
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root

from perilscope.operators.events import event_losses, period_losses
from perilscope.plans import tables
from perilscope.plans.curve_reports import approx_oep_quantiles, ep_precision_check
from perilscope.plans.event_reports import approx_event_count


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, folder):
    small_dir = os.path.join(data_root(), folder)
    periods = period_losses(event_losses(tables.gu(spark, small_dir), [], dated=True)).where(F.col("OEP").isNotNull())
    losses = sorted((r["OEP"] for r in periods.collect()), reverse=True)
    m = len(losses)
    d = math.ceil(0.001 * m)
    for r in approx_oep_quantiles(spark, small_dir).collect():
        k = min(m, max(1, round(250000 / r["Target"])))
        lo, hi = losses[min(m, k + d) - 1], losses[max(1, k - d) - 1]
        assert lo <= r["Loss"] <= hi


def test_event_counts_within_five_percent(spark, small_dir):
    both = tables.both(spark, small_dir)
    exact = {(r[0], r[1]): r[2] for r in both.groupBy("Perspective", "LobName").agg(F.countDistinct("EventId")).collect()}
    for r in approx_event_count(spark, small_dir).collect():
        e = exact[(r["Perspective"], r["LobName"])]
        assert r["Events"] == e if e < 100 else abs(r["Events"] - e) <= 0.05 * e


def test_double_and_decimal_tables_agree(spark, small_dir):
    rows = ep_precision_check(spark, small_dir).collect()
    assert rows and all(r["MaxRelDiff"] < 1e-9 for r in rows)
