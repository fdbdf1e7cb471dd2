"""Checks that must be able to fail: resumed reports, reconciliation flags, coverage ids, malformed text, exact decimals."""

import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from perilscope.operators.exposure import coverage_rows
from perilscope.plans import exposure_reports, report
from perilscope.plans.curve_reports import ep_decimal_from
from perilscope.settings import ReportSettings
from perilscope.sources import read_locations
from tests.test_exact_sums import losses

ORDER = ["Product", "Level", "Perspective"]


def slices(manifest):
    return [tuple(r) for r in manifest.drop("Resumed").orderBy(*ORDER).collect()]


def copy_losses(source, folder):
    for name in ("gu_losses", "gr_losses"):
        shutil.copy(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return f"{folder}/gu_losses.parquet", f"{folder}/gr_losses.parquet"


def test_resume_keeps_nothing_of_an_earlier_run_with_other_settings(spark, small_dir, scratch_dir):
    gu, gr = copy_losses(small_dir, scratch_dir)
    out, s = f"{scratch_dir}/out", ReportSettings(speriod=1000, samples=5)
    report.run_report(spark, gu, gr, out, country="NL")
    with pytest.raises(report.ReportInterrupted):
        report.run_report(spark, gu, gr, out, s, country="NL", stop_after=2)
    resumed = report.run_report(spark, gu, gr, out, s, country="NL", resume=True)
    assert resumed.where("Resumed").count() == 2
    assert slices(resumed) == slices(report.run_report(spark, gu, gr, f"{scratch_dir}/whole", s, country="NL"))


def test_resume_with_the_line_plt_reads_no_raw_losses(spark, small_dir, scratch_dir, monkeypatch):
    gu, gr = copy_losses(small_dir, scratch_dir)
    with pytest.raises(report.ReportInterrupted):
        report.run_report(spark, gu, gr, f"{scratch_dir}/out", stop_after=4)

    def no_reader(*args):
        raise AssertionError("raw losses were read")

    whole = slices(report.run_report(spark, gu, gr, f"{scratch_dir}/whole"))
    monkeypatch.setattr(report, "read_losses", no_reader)
    monkeypatch.setattr(report, "read_perspectives", no_reader)
    assert slices(report.run_report(spark, gu, gr, f"{scratch_dir}/out", resume=True)) == whole


def test_resume_starts_over_when_the_input_changed(spark, small_dir, scratch_dir):
    gu, gr = copy_losses(small_dir, scratch_dir)
    out = f"{scratch_dir}/out"
    with pytest.raises(report.ReportInterrupted):
        report.run_report(spark, gu, gr, out, country="NL", stop_after=3)
    os.replace(shutil.copy(gr, f"{scratch_dir}/copy"), gu)
    resumed = report.run_report(spark, gu, gr, out, country="NL", resume=True)
    assert resumed.where("Resumed").count() == 0
    assert slices(resumed) == slices(report.run_report(spark, gu, gr, f"{scratch_dir}/whole", country="NL"))


def test_coverage_ids_follow_location_then_loss_type(spark):
    value = {f"{p}CV{k}VAL": float(k) for p in ("EQ", "WS") for k in (1, 2, 3)}
    rows = spark.createDataFrame([{"LOCNUM": n, **value} for n in (2, 1, 1, 3)])
    got = coverage_rows(rows).orderBy("LOCCVGID").select("LOCNUM", "losstype", "LOCCVGID").collect()
    expected = [(1, t) for t in (1, 1, 2, 2, 3, 3)] + [(n, t) for n in (2, 3) for t in (1, 2, 3)]
    assert [tuple(r) for r in got] == [(n, t, k + 1) for k, (n, t) in enumerate(expected)]


def test_malformed_text_values_are_named_and_flagged(spark, scratch_dir):
    # Made up for the test: one coverage value is no number.
    header = ["LOCNUM", "EQCV1VAL", "EQCV2VAL", "EQCV3VAL", "WSCV1VAL", "WSCV2VAL", "WSCV3VAL"]
    with open(f"{scratch_dir}/locations.tsv", "w") as file:
        file.write("\n".join("\t".join(row) for row in [header, ["1", "12x", "5", "5", "1", "1", "1"], ["2", "12", "5", "5", "1", "1", "1"]]))
    flagged = exposure_reports.flag_locations(read_locations(spark, f"{scratch_dir}/locations.tsv"))
    got = {r["LOCNUM"]: (r["Issue"], r["MalformedColumns"]) for r in flagged.collect()}
    assert got == {1: ("malformed_value", "EQCV1VAL"), 2: (None, None)}


@pytest.mark.parametrize("periods", [250_000, 10_000_000])
def test_decimal_curve_keeps_six_decimals(spark, periods):
    losses = [Decimal("1000.123456"), Decimal("20.654321"), Decimal("3.000001")]
    rows = spark.createDataFrame([("COM", k, k, float(v)) for k, v in enumerate(losses, 1)], "LobName string, PeriodId long, EventId long, Loss double")
    got = ep_decimal_from(rows, ReportSettings(speriod=periods, samples=1)).where("EPType = 'TCE-OEP'").orderBy("ReturnPeriod").first()
    # The smallest target is nearest to the last rank: L3 + sum((L[j] - L[j+1]) * (2j + 1)) / (2 * 3).
    expected = losses[2] + ((losses[0] - losses[1]) * 3 + (losses[1] - losses[2]) * 5) / 6
    assert abs(got["Loss"] - expected) <= expected * Decimal("1e-12")


def test_a_report_finds_the_country_of_names_without_a_number(spark, scratch_dir):
    """The same country as the share of names before the first underscore, whether or not there is one."""
    path = f"{scratch_dir}/losses"
    losses(spark, 50).withColumn("LocationName", F.lit("Netherlands")).write.parquet(path)
    assert report.find_country(spark, path, path, strict=True) == "Netherlands"
