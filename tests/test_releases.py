"""Readers see a load or a report whole or not at all. All rows are made up for the test."""

import os

import pytest
from pyspark.sql import functions as F

from perilscope.plans.report import open_report, publish_report, slice_path, Slice, ReportInterrupted
from perilscope.sources.releases import Releases
from perilscope.sources.sinks import RejectedRowsError, TargetCountError
from perilscope.sources.target_lists import Target, load_all_or_none, read_target, read_targets
from tests.test_exact_sums import losses


def test_the_newest_record_counts(spark, scratch_dir):
    records = Releases(spark, f"{scratch_dir}/records")
    assert list(records.newest_first()) == []
    for line in ("first", "zweite é"):
        records.add(line)
    assert list(records.newest_first()) == ["zweite é", "first"]


def test_loads_take_effect_in_all_targets_or_none(spark, scratch_dir):
    targets = [Target(f"{scratch_dir}/t{i}") for i in range(3)]

    def rows(n, start):
        return spark.range(start, start + n).select((F.col("id") - start).cast("int").alias("Shard"), F.col("id").alias("x"), F.lit(None).cast("int").alias("y"))

    def held():
        return {(i, t): [r["x"] for r in read_target(spark, target, t, scratch_dir).collect()] for i, target in enumerate(targets) for t in ("a", "b")}

    load_all_or_none({"a": (rows(3, 0), ["x"]), "b": (rows(3, 10), [])}, targets, scratch_dir)
    first = held()
    assert first == {(i, t): [i + 10 * (t == "b")] for i in range(3) for t in "ab"}
    with pytest.raises(TargetCountError):
        load_all_or_none({"a": (rows(3, 20), []), "b": (rows(4, 30), [])}, targets, scratch_dir)
    with pytest.raises(RejectedRowsError):
        load_all_or_none({"a": (rows(3, 20), []), "b": (rows(3, 30), ["y"])}, targets, scratch_dir)
    with pytest.raises(RejectedRowsError):
        strict = [*targets[:2], Target(targets[2].folder, {"b": F.col("x") < 32})]
        load_all_or_none({"a": (rows(3, 20), []), "b": (rows(3, 30), [])}, strict, scratch_dir)
    assert held() == first and not os.listdir(f"{scratch_dir}/drafts")
    load_all_or_none({"a": (rows(2, 20), []), "b": (rows(1, 30), [])}, targets, scratch_dir)
    assert held() == first | {(0, "a"): [20], (1, "a"): [21], (0, "b"): [30]}


def test_targets_are_read_together(spark, scratch_dir):
    targets = [Target(f"{scratch_dir}/target {i}") for i in range(4)]
    for start, n in ((0, 4), (10, 2)):
        rows = spark.range(start, start + n).select((F.col("id") - start).cast("int").alias("Shard"), F.col("id").alias("x"))
        load_all_or_none({"a": (rows, [])}, targets, scratch_dir)
    found = read_targets(spark, targets[::-1], "a", scratch_dir)
    assert sorted((r["Target"], r["x"]) for r in found.collect()) == [(0, 3), (1, 2), (2, 11), (3, 10)]
    assert len(found.inputFiles()) == 4
    with pytest.raises(FileNotFoundError):
        read_targets(spark, [*targets, Target(f"{scratch_dir}/other")], "a", scratch_dir)


def test_a_stopped_report_is_not_shown(spark, scratch_dir):
    rows = losses(spark, 200)
    for name, df in (("old", rows), ("new", rows.limit(20))):
        df.write.parquet(f"{scratch_dir}/{name}")
    address, plt = f"{scratch_dir}/report", Slice("PLT", "Lob", "GU")
    with pytest.raises(FileNotFoundError):
        open_report(spark, address)
    publish_report(spark, f"{scratch_dir}/old", f"{scratch_dir}/old", address)
    opened = open_report(spark, address)
    count = spark.read.parquet(slice_path(opened, plt)).count()
    with pytest.raises(ReportInterrupted):
        publish_report(spark, f"{scratch_dir}/new", f"{scratch_dir}/new", address, stop_after=7)
    assert open_report(spark, address) == opened
    publish_report(spark, f"{scratch_dir}/new", f"{scratch_dir}/new", address)
    assert open_report(spark, address) != opened
    assert spark.read.parquet(slice_path(opened, plt)).count() == count > 20
