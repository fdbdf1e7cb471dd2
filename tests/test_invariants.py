"""Properties that hold on any input: curve order, totals across levels, dense ids, plans."""

from pyspark.sql import functions as F
from perilscope.plans import exposure_reports, loss_reports, tables
from perilscope.plans.event_reports import loss_step_differences


def test_line_aal_sums_to_portfolio(spark, small_dir):
    lob = loss_reports.lob_stats(spark, small_dir).groupBy("Perspective").agg(F.sum("AAL").alias("s"))
    port = loss_reports.portfolio_stats(spark, small_dir)
    for r in lob.join(port, "Perspective").collect():
        assert abs(r["s"] - r["AAL"]) <= 1e-9 * max(1.0, abs(r["AAL"]))


def test_coverage_ids_are_dense(spark, small_dir):
    cov = exposure_reports.coverage_rows(spark, small_dir)
    n = cov.count()
    stats = cov.agg(F.min("LOCCVGID"), F.max("LOCCVGID"), F.countDistinct("LOCCVGID")).first()
    assert tuple(stats) == (1, n, n)
    assert n == 3 * tables.locations(spark, small_dir).count()


def test_positions_do_not_depend_on_partitioning(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = loss_step_differences(spark, small_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = loss_step_differences(spark, small_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [(r["Position"], r["Loss"], r["Step"]) for r in a] == [(r["Position"], r["Loss"], r["Step"]) for r in b]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = loss_reports.ep_by_lob(spark, small_dir)
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(PeriodId)" in plan or "IsNotNull(PeriodId)" in plan
    assert "LocationName" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_python_udf_in_plans(spark, small_dir):
    for df in (loss_reports.ep_by_lob(spark, small_dir), loss_reports.plt_by_lob(spark, small_dir),
               exposure_reports.coverage_rows(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_orphan_locations_found_when_exposure_lacks_them(spark, small_dir, scratch_dir):
    import os
    from collections import Counter

    from perilscope.plans.exposure_reports import orphan_loss_locations

    for name in ("gu_losses", "gr_losses"):
        spark.read.parquet(tables.table_path(small_dir, name)).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    # Drop every location whose number is below 300 from the exposure copy, so their losses become orphans.
    spark.read.parquet(tables.table_path(small_dir, "locations")).where(F.col("LOCNUM") >= 300) \
        .write.parquet(os.path.join(scratch_dir, "locations.parquet"))
    got = {(r["Perspective"], r["LocationId"]): r["Rows"] for r in orphan_loss_locations(spark, scratch_dir).collect()}
    known = {r["LOCNUM"] for r in spark.read.parquet(os.path.join(scratch_dir, "locations.parquet")).collect()}
    want = Counter()
    for p, name in (("GU", "gu_losses"), ("GR", "gr_losses")):
        for r in spark.read.parquet(tables.table_path(small_dir, name)).select("LocationId").collect():
            if r["LocationId"] is not None and r["LocationId"] not in known:
                want[(p, r["LocationId"])] += 1
    assert got and got == dict(want)
