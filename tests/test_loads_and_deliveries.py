"""Loads by a caller's rules, merged deliveries and accumulated values on small rows made up for the tests."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from perilscope.operators.accumulation import accumulate, in_reached_cubes
from perilscope.operators.exposure import load_target
from perilscope.operators.stats import annual_volatility
from perilscope.sources.exposure import read_locations
from perilscope.sources.sinks import RejectedRowsError, TargetCountError

RULES = "table_name string, column_name string, ordinal int, data_type string, is_foreign_key boolean, is_nullable boolean, source_column string, in_null_list boolean, in_blank_list boolean, in_zero_list boolean, specific_default string"


def rule(ordinal, name, kind, source=None, default=None, foreign=False, nullable=False, null=False, blank=False, zero=False):
    return ("site", name, ordinal, kind, foreign, nullable, source, null, blank, zero, default)


@pytest.fixture
def rules(spark):
    return spark.createDataFrame([
        rule(1, "SITEID", "bigint"), rule(2, "LOC", "bigint", "LOCNUM", foreign=True), rule(3, "NAME", "varchar", "LOCNAME"),
        rule(4, "TOWN", "varchar", "TOWN", blank=True), rule(5, "OWNERID", "bigint", foreign=True, default="5"),
        rule(6, "AGE", "int", null=True, default="10", nullable=True), rule(7, "ROOF", "varchar", blank=True, zero=True),
        rule(8, "FLOORS", "int", zero=True, default="2"), rule(9, "CUR", "varchar", default="USD"), rule(10, "NOTE", "varchar"),
    ], RULES)


def locations(spark, folder, values="1\t2\t3\t4\t5\t6"):
    path = os.path.join(folder, "locations.tsv")
    with open(path, "w") as f:
        f.write("LOCNUM\tLOCNAME\tEQCV1VAL\tEQCV2VAL\tEQCV3VAL\tWSCV1VAL\tWSCV2VAL\tWSCV3VAL\n")
        f.writelines(f"{n}\t{name}\t{values}\n" for n, name in ((9, " Café 9 "), (4, "B"), (7, "C")))
    return read_locations(spark, path)


def test_target_is_filled_by_the_first_rule_that_fits(spark, scratch_dir, rules):
    got = load_target(locations(spark, scratch_dir), rules, "site", os.path.join(scratch_dir, "site"), targets=2, shard_size=2)
    assert got.columns == ["Shard", "SITEID", "LOC", "NAME", "AGE", "ROOF", "FLOORS", "CUR", "NOTE"]
    rest = (None, " ", 0, "USD", "0")
    assert [tuple(r) for r in got.orderBy("SITEID").collect()] == [(0, 1, 4, "B", *rest), (0, 2, 7, "C", *rest), (1, 3, 9, " Café 9 ", *rest)]


def test_load_writes_nothing_if_it_cannot_load_all(spark, scratch_dir, rules):
    root = os.path.join(scratch_dir, "site")
    with pytest.raises(TargetCountError):
        load_target(locations(spark, scratch_dir), rules, "site", root, targets=1, shard_size=2)
    with pytest.raises(RejectedRowsError):
        load_target(locations(spark, scratch_dir, "1\tmany\t3\t4\t5\t6"), rules, "site", root, targets=2, shard_size=2)
    strict = rules.withColumn("is_nullable", F.lit(False))
    with pytest.raises(RejectedRowsError):
        load_target(locations(spark, scratch_dir), strict, "site", root, targets=2, shard_size=2)
    assert not os.path.exists(root)


def test_accumulation_crosses_the_meridian_and_the_pole(spark):
    rows = [(1, 10.0, 0.001, 180.0), (2, 20.0, 0.001, -179.999), (3, 5.0, 89.999, 0.0), (4, 6.0, 89.999, 180.0), (5, 1.0, 0.0, 0.0),
            (6, 1.0, None, 3.0), (7, 1.0, float("nan"), 3.0), (8, 2.0, 45.0, 3.0), (9, 3.0, 45.0, 3.0), (10, 4.0, 45.00449, 3.0), (11, 4.0, 45.0045, 3.0)]
    got = accumulate(spark.createDataFrame(rows, "LOCNUM long, TIV double, LATITUDE double, LONGITUDE double"))
    found = {r[0]: (r[2], r[3]) for r in got.collect()}
    assert found == {1: (1, 30.0), 2: (1, 30.0), 3: (1, 11.0), 4: (1, 11.0), 8: (2, 9.0), 9: (2, 9.0), 10: (3, 13.0), 11: (1, 8.0)}


def test_accumulation_equals_a_comparison_of_all_pairs(spark):
    r = random.Random(4)
    rows = [(i, float(r.randint(0, 9)), 52 + r.random() / 20, 5 + r.random() / 15) for i in range(700)]
    rows += [(1000 + i, 1.0, *rows[i][2:]) for i in range(40)]

    def near(a, b):
        (p, q), (s, t) = (map(math.radians, x[2:]) for x in (a, b))
        return 2 * 6371008.8 * math.asin(math.sqrt(math.sin((s - p) / 2) ** 2 + math.cos(p) * math.cos(s) * math.sin((t - q) / 2) ** 2)) <= 500

    got = accumulate(spark.createDataFrame(rows, "LOCNUM long, TIV double, LATITUDE double, LONGITUDE double"))
    found = {x[0]: (x[2], x[3]) for x in got.collect()}
    assert found == {a[0]: (sum(near(a, b) for b in rows) - 1, sum(b[1] for b in rows if near(a, b))) for a in rows}


def test_points_go_to_few_cubes(spark):
    r = random.Random(4)
    points = spark.createDataFrame([tuple(r.uniform(-1e5, 1e5) for _ in range(3)) for _ in range(2000)], "x double, y double, z double")
    assert 2000 < in_reached_cubes(points, 500.0).count() < 4 * 2000


def test_volatility_counts_years_without_loss(spark):
    got = annual_volatility(spark.createDataFrame([("a", 4.0), ("a", 8.0), ("b", 0.0)], "line string, L double"), ["line"], 4)
    assert {r["line"]: (r["AAL"], round(r["Std"] ** 2, 9), r["CV"] is None) for r in got.collect()} == {"a": (3.0, 11.0, False), "b": (0.0, 0.0, True)}
