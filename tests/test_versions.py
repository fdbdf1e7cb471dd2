"""Differences of two table versions against plain counts of rows. All rows are made up for the test."""

import random
from collections import Counter

import pytest

from perilscope.operators.versions import changed_rows

SCHEMA = "EventId bigint, Loss double, a string, b string"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("bits", [0, 4, 16])
def test_all_planted_differences_are_found(spark, bits):
    r = random.Random(7)
    old = [(r.randint(0, 400), r.choice([None, float("nan"), 1.0, 2.5]), r.choice([None, "", "x"]), r.choice([None, "", "x"])) for _ in range(3000)]
    new = old[50:] + [(1, 2.5, None, "swapped"), (9999, 0.0, None, None), *old[100:110]]
    old = [*old, (1, 2.5, "swapped", None)]
    r.shuffle(new)
    before, after = Counter(map(str, old)), Counter(map(str, new))
    expected = {k: (before[k], after[k]) for k in before | after if before[k] != after[k]}
    got = changed_rows(table(spark, old), table(spark, new), ["EventId"], bits).collect()
    assert {str(tuple(x)[:4]): (x["OldCopies"], x["NewCopies"]) for x in got} == expected and len(got) == len(expected)


def test_equal_versions_have_no_differences(spark):
    rows = [(i % 7, float(i), None, "x") for i in range(500)]
    same = changed_rows(table(spark, rows), table(spark, rows[::-1]), ["EventId"])
    assert same.count() == 0
    assert changed_rows(table(spark, []), table(spark, []), ["EventId"]).count() == 0
