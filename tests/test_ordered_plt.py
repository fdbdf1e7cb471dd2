"""The line PLT that the report writes: the rows of the plain roll-up, with each period's in one file."""

import datetime

from pyspark.sql import functions as F

from perilscope.operators.plt import plt_by_lob, plt_by_lob_in_order

COLUMNS = "PeriodId long, EventId long, EventDate timestamp, LossDate timestamp, Region string, Peril string, Weight double, LobId long, LobName string, Loss double"


def losses(spark, rows=6000):
    """Made-up losses: 500 periods, a storm in period 7 with a third of all rows, and some rows without period or loss."""
    day = datetime.datetime(2024, 1, 1)
    found = []
    for i in range(rows):
        period = 7 if i % 3 == 0 else None if i % 50 == 1 else i * 7919 % 500
        date = day + datetime.timedelta(days=(period or 0) % 300)
        found.append((period, (period or 0) * 10, date, date + datetime.timedelta(days=i % 2), "EU", "WS", 0.5, i % 4, f"L{i % 4}", None if i % 11 == 0 else i / 7))
    return spark.createDataFrame(found, COLUMNS).repartition(6)


def test_rows_equal_those_of_the_plain_rollup(spark):
    table = losses(spark)
    found, expected = plt_by_lob_in_order(table), plt_by_lob(table)
    assert found.schema == expected.schema
    assert sorted(map(repr, found.collect())) == sorted(map(repr, expected.collect()))
    assert plt_by_lob_in_order(table.limit(0)).count() == 0


def test_each_period_lies_in_one_file(spark, scratch_dir):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        plt_by_lob_in_order(losses(spark)).write.parquet(f"{scratch_dir}/plt")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    places = spark.read.parquet(f"{scratch_dir}/plt").where("PeriodId <> 7").select("PeriodId", F.input_file_name().alias("file"))
    files = places.groupBy("PeriodId").agg(F.countDistinct("file").alias("n"))
    assert files.count() > 300 and files.where("n > 1").count() == 0
