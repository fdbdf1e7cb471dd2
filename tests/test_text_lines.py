"""Delimited text is read so that every line is accounted for. All lines are made up for the test."""

import pytest
from pyspark.sql import types as T

from perilscope.plans.exposure_reports import location_lines
from perilscope.schemas import LOCATION_SCHEMA
from perilscope.sources.common import MissingColumnsError
from perilscope.sources.text import scan_text

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()), T.StructField("value", T.DoubleType())])
LINES = {
    '1\t"x ""q"" \ty\nz"\t2.5': (1, 'x "q" \ty\nz', 2.5, None),
    "2\t\t": (2, None, None, None),
    '3\t""\t1e3': (3, "", 1000.0, None),
    "4\t é \t-1": (4, " é ", -1.0, None),
    '5\t"a\r\nb"\t0': (5, "a\r\nb", 0.0, None),
    "6\tx\tn/a": "unreadable_value",
    '7\tx\t"1,5"': "unreadable_value",
    "8\tx": "missing_field",
    '9\t"bro\nken\t"': "missing_field",
    "10\tx\t1\tx": "surplus_field",
    '11\t"in\tside"\t1\t""': "surplus_field",
}


def write(folder, name, lines):
    with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")


def expected(lines):
    return sorted(((*v, None) if isinstance(v, tuple) else (None, None, None, v, k) for k, v in lines.items()), key=str)


def test_every_line_is_a_row_or_keeps_its_text(spark, scratch_dir):
    write(scratch_dir, "a.tsv", ["id\tname\tvalue", *LINES])
    write(scratch_dir, "b.tsv", ["id\tname\tvalue", *LINES])
    rows = scan_text(spark, scratch_dir, SCHEMA, "\t", header=True)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(expected(LINES) * 2, key=str)


def test_columns_go_by_position_without_a_header(spark, scratch_dir):
    write(scratch_dir, "a.csv", [line.replace("\t", ";") for line in LINES])
    rows = scan_text(spark, scratch_dir, SCHEMA, ";")
    good = sorted(v[0] for v in LINES.values() if isinstance(v, tuple))
    assert [r[0] for r in rows.select("id").where("id is not null").orderBy("id").collect()] == good
    assert rows.where("Problem is null").count() == len(good) and rows.where("Line is not null").count() == len(LINES) - len(good)


def test_lines_of_one_file_are_shared_by_tasks_without_quoted_breaks(spark, scratch_dir):
    lines = {k: v for k, v in LINES.items() if "\n" not in k}
    write(scratch_dir, "a.tsv", ["id\tname\tvalue", *lines])
    rows = scan_text(spark, scratch_dir, SCHEMA, "\t", header=True, quoted_breaks=False)
    assert sorted(map(tuple, rows.collect()), key=str) == expected(lines)


def test_location_lines_are_split_into_loaded_and_quarantined(spark, scratch_dir):
    names = [*reversed(LOCATION_SCHEMA.names), "Remark"]
    write(scratch_dir, "in.tsv", ["\t".join(names), "\t".join(["1"] * 18), "\t".join(["1"] * 17), "\t".join(["1"] * 16 + ["x", "kept"])])
    rows = location_lines(spark, f"{scratch_dir}/in.tsv", f"{scratch_dir}/out")
    assert rows.columns == [*names, "Problem", "Line"]
    assert sorted(r["Problem"] or "" for r in rows.collect()) == ["", "missing_field", "unreadable_value"]
    assert spark.read.parquet(f"{scratch_dir}/out/Quarantine=true").count() == 2
    write(scratch_dir, "poor.tsv", ["LOCNUM\tLOCNAME", "1\tx"])
    with pytest.raises(MissingColumnsError, match="EQCV1VAL"):
        location_lines(spark, f"{scratch_dir}/poor.tsv", f"{scratch_dir}/none")
