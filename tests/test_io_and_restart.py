"""Readers, sinks, report resumption and stream restarts."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from perilscope.operators import exposure as exp
from perilscope.plans import tables
from perilscope.plans.report import ReportInterrupted, run_report
from perilscope.sources import read_locations
from perilscope.sources.common import MissingColumnsError
from perilscope.sources.sinks import TargetCountError, load_shards_parquet, load_shards_to_folders
from perilscope.streaming.incremental import plt_sums, run_streaming_aal, run_streaming_plt
from tests.helpers import assert_same_rows


def test_tab_separated_locations_round_trip(spark, small_dir, scratch_dir):
    loc = tables.locations(spark, small_dir)
    path = os.path.join(scratch_dir, "locations.tsv")
    (loc.coalesce(1).write.option("sep", "\t").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    back = read_locations(spark, path, fmt="tsv")
    assert back.where("MalformedColumns is not null").isEmpty()
    back = back.drop("MalformedColumns")
    assert back.schema == loc.schema
    assert_same_rows(back.collect(), loc.collect())


def test_location_file_without_coverage_column_is_rejected(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "bad.tsv")
    tables.locations(spark, small_dir).drop("WSCV2VAL").coalesce(1).write.option("sep", "\t").option("header", True).csv(path)
    with pytest.raises(MissingColumnsError):
        read_locations(spark, path, fmt="tsv")


def test_loss_table_without_required_column_is_rejected(spark, small_dir, scratch_dir):
    from perilscope.sources import read_losses

    path = os.path.join(scratch_dir, "losses")
    spark.read.parquet(tables.table_path(small_dir, "gu_losses")).drop("EventDate").write.parquet(path)
    with pytest.raises(MissingColumnsError):
        read_losses(spark, path)


def test_decimal_ids_are_accepted(spark, small_dir, scratch_dir):
    from perilscope.sources import read_losses

    path = os.path.join(scratch_dir, "losses")
    raw = spark.read.parquet(tables.table_path(small_dir, "gu_losses"))
    raw.select(*[F.col(c).cast("decimal(38,0)").alias(c) if c in ("PeriodId", "EventId", "LobId") else F.col(c) for c in raw.columns]).write.parquet(path)
    got = read_losses(spark, path)
    assert dict(got.dtypes)["PeriodId"] == "bigint"
    assert_same_rows(got.collect(), tables.gu(spark, small_dir).collect())


def test_shards_need_enough_targets(spark, small_dir, scratch_dir):
    loc = tables.locations(spark, small_dir)
    rows = exp.loccvg_rows(loc, tables.load_columns(spark, small_dir), shard_size=100)
    shards = rows.agg(F.max("Shard")).first()[0] + 1
    assert shards >= 2
    with pytest.raises(TargetCountError):
        load_shards_to_folders(rows, [os.path.join(scratch_dir, "t0")])
    targets = [os.path.join(scratch_dir, f"t{i}") for i in range(shards)]
    assert load_shards_to_folders(rows, targets) == shards
    assert sum(spark.read.parquet(t).count() for t in targets) == rows.count()
    assert spark.read.parquet(targets[0]).agg(F.max("LOCCVGID")).first()[0] == 100


def test_partitioned_shard_load_replaces_earlier_rows(spark, small_dir, scratch_dir):
    rows = exp.eqdet_rows(tables.locations(spark, small_dir), tables.load_columns(spark, small_dir), shard_size=40)
    root = os.path.join(scratch_dir, "eqdet")
    load_shards_parquet(rows, root)
    load_shards_parquet(rows, root)
    assert spark.read.parquet(root).count() == rows.count()


def test_detail_rows_only_for_earthquake(spark, small_dir):
    with pytest.raises(ValueError):
        exp.eqdet_rows(tables.locations(spark, small_dir), tables.load_columns(spark, small_dir), peril=2)


def test_report_resumes_without_leftovers(spark, small_dir, scratch_dir):
    gu, gr = tables.table_path(small_dir, "gu_losses"), tables.table_path(small_dir, "gr_losses")
    clean = run_report(spark, gu, gr, os.path.join(scratch_dir, "clean"), country="NL").drop("Resumed")
    out = os.path.join(scratch_dir, "resumed")
    with pytest.raises(ReportInterrupted):
        run_report(spark, gu, gr, out, country="NL", stop_after=4)
    # Leave a stray file in the next slice's folder, as a stopped writer would.
    stray = os.path.join(out, "NL", "EP", "Portfolio", "GR")
    os.makedirs(stray, exist_ok=True)
    spark.range(3).write.parquet(os.path.join(stray, "_temporary_left"))
    resumed = run_report(spark, gu, gr, out, country="NL", resume=True)
    flags = {(r["Product"], r["Level"], r["Perspective"]): r["Resumed"] for r in resumed.collect()}
    assert sum(flags.values()) == 4 and len(flags) == 12
    assert_same_rows(resumed.drop("Resumed").collect(), clean.collect())
    a = spark.read.parquet(os.path.join(out, "NL", "PLT", "Lob", "GU"))
    b = spark.read.parquet(os.path.join(scratch_dir, "clean", "NL", "PLT", "Lob", "GU"))
    assert_same_rows(a.collect(), b.collect())
    assert dict(a.dtypes)["PeriodId"] == "decimal(38,0)"


def test_stream_restart_neither_loses_nor_doubles(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    os.makedirs(src)
    gu = spark.read.parquet(tables.table_path(small_dir, "gu_losses"))
    parts = gu.randomSplit([0.5, 0.5], seed=7)
    parts[0].write.parquet(os.path.join(src, "part0"))
    shutil.move(os.path.join(src, "part0"), os.path.join(src, "a"))
    table = os.path.join(scratch_dir, "plt")
    first = run_streaming_plt(spark, os.path.join(src, "a"), table)
    assert first.count() > 0
    # A second delivery lands in the same folder; the restarted stream picks up only the new files.
    parts[1].write.parquet(os.path.join(src, "b_tmp"))
    for f in os.listdir(os.path.join(src, "b_tmp")):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(src, "b_tmp", f), os.path.join(src, "a", "b_" + f))
    final = run_streaming_plt(spark, os.path.join(src, "a"), table)
    from perilscope.operators.plt import plt_by_lob

    assert_same_rows(final.collect(), plt_by_lob(tables.gu(spark, small_dir)).collect())
    aal = run_streaming_aal(spark, os.path.join(src, "a"), os.path.join(scratch_dir, "aal"))
    assert aal.agg(F.sum("Rows")).first()[0] == gu.count()


def test_report_rerun_overwrites_and_foreign_runs_are_not_resumed(spark, small_dir, scratch_dir):
    gu, gr = tables.table_path(small_dir, "gu_losses"), tables.table_path(small_dir, "gr_losses")
    out = os.path.join(scratch_dir, "rep")
    run_report(spark, gu, gr, out, country="NL")
    again = run_report(spark, gu, gr, out, country="NL")
    assert not any(r["Resumed"] for r in again.collect())
    # A resume with other settings must not keep slices of the earlier run.
    from perilscope.settings import ReportSettings

    other = run_report(spark, gu, gr, out, ReportSettings(speriod=25000, samples=10), country="NL", resume=True)
    assert not any(r["Resumed"] for r in other.collect())
    same = run_report(spark, gu, gr, out, ReportSettings(speriod=25000, samples=10), country="NL", resume=True)
    assert all(r["Resumed"] for r in same.collect())


def test_stream_stores_at_most_two_rows_for_each_row_of_the_table(spark, small_dir, scratch_dir):
    from perilscope.operators.plt import plt_by_lob

    src = os.path.join(scratch_dir, "incoming")
    gu = spark.read.parquet(tables.table_path(small_dir, "gu_losses"))
    gu.repartition(7).write.parquet(src)
    table = os.path.join(scratch_dir, "plt")
    got = run_streaming_plt(spark, src, table, max_files_per_trigger=1)
    assert_same_rows(got.collect(), plt_by_lob(tables.gu(spark, small_dir)).collect())
    stored = plt_sums(table).stored_rows(spark).orderBy("batch").collect()
    assert len(stored) == 7 and stored[-1]["rows"] <= 2 * got.count()
    assert sum(spark.read.parquet(f).count() for f in glob.glob(os.path.join(table, "merged", "*")) + glob.glob(os.path.join(table, "batches", "*"))) == stored[-1]["rows"]


def test_replayed_batch_is_not_counted_twice(spark, small_dir, scratch_dir):
    src = os.path.join(scratch_dir, "incoming")
    spark.read.parquet(tables.table_path(small_dir, "gu_losses")).repartition(3).write.parquet(src)
    table = os.path.join(scratch_dir, "plt")
    first = run_streaming_plt(spark, src, table, max_files_per_trigger=1).collect()
    # As if the run had stopped after writing its last batch and before committing it.
    commits = os.path.join(table, "_checkpoint", "commits")
    for name in ("2", ".2.crc"):
        shutil.move(os.path.join(commits, name), os.path.join(scratch_dir, name))
    assert_same_rows(run_streaming_plt(spark, src, table, max_files_per_trigger=1).collect(), first)


def test_loss_folder_ignores_stray_files(spark, small_dir, scratch_dir):
    from perilscope.sources import read_losses

    path = os.path.join(scratch_dir, "delivery")
    spark.read.parquet(tables.table_path(small_dir, "gu_losses")).repartition(3).write.parquet(path)
    # A made-up note left in the delivery folder.
    with open(os.path.join(path, "README.txt"), "w") as f:
        f.write("delivered with three parts\n")
    assert read_losses(spark, path).count() == tables.gu(spark, small_dir).count()


def test_load_fails_loudly_on_rows_the_target_rejects(spark, small_dir, scratch_dir):
    from perilscope.sources.sinks import RejectedRowsError

    loc = tables.locations(spark, small_dir)
    cat = tables.load_columns(spark, small_dir)
    rules = exp.resolve_rules(cat, "loccvg")
    required = exp.not_null_columns(rules)
    assert "VALUEAMT" in required and "PAYOUTTYPE" not in required
    rows = exp.loccvg_rows(loc, cat, shard_size=100)
    if rows.where(F.col("VALUEAMT").isNull()).count() == 0:
        pytest.skip("no null coverage values in this folder")
    with pytest.raises(RejectedRowsError, match="VALUEAMT"):
        load_shards_parquet(rows, os.path.join(scratch_dir, "rejected"), not_null=required)
    assert not os.path.exists(os.path.join(scratch_dir, "rejected"))
    clean = rows.where(F.col("VALUEAMT").isNotNull())
    load_shards_parquet(clean, os.path.join(scratch_dir, "loaded"), not_null=required)
    assert spark.read.parquet(os.path.join(scratch_dir, "loaded")).count() == clean.count()


def test_report_layout_and_stored_types(spark, small_dir, scratch_dir):
    import glob

    import pyarrow.parquet as pq

    gu, gr = tables.table_path(small_dir, "gu_losses"), tables.table_path(small_dir, "gr_losses")
    out = os.path.join(scratch_dir, "layout")
    run_report(spark, gu, gr, out, prefix="report_")
    roots = os.listdir(out)
    assert roots == ["report_NL"]
    root = os.path.join(out, "report_NL")
    for product in ("EP", "PLT", "STATS"):
        for level in ("Lob", "Portfolio"):
            for persp in ("GU", "GR"):
                assert os.path.exists(os.path.join(root, product, level, persp, "_SUCCESS"))
    lines = sorted(d for d in os.listdir(os.path.join(root, "EP", "Lob", "GU")) if d.startswith("LobName="))
    assert lines and all(d.split("=", 1)[1] in ("AGR", "AUTO", "COM", "IND", "SPER", "FRST", "GLH") for d in lines)
    part = glob.glob(os.path.join(root, "PLT", "Lob", "GU", "*.parquet"))[0]
    schema = pq.read_schema(part)
    assert str(schema.field("EventDate").type).startswith("timestamp[ms")
    assert str(schema.field("PeriodId").type) == "decimal128(38, 0)"


def test_unparseable_text_values_become_null(spark, scratch_dir):
    # Made-up tab-separated location file with one malformed coverage value and one malformed LOCNUM.
    path = os.path.join(scratch_dir, "loc.tsv")
    header = "LOCNUM\tACCNTNUM\tLOCNAME\tCNTRYCODE\tEQCV1VAL\tEQCV2VAL\tEQCV3VAL\tWSCV1VAL\tWSCV2VAL\tWSCV3VAL"
    rows = ["1\tA1\tStreet 1\tNL\t100.5\t20\t\t90\t10\t5", "2\tA1\tStreet 2 \tNL\tn/a\t0\t0\t0\t0\t0", "x3\tA2\tStreet 3\tBE\t1\t1\t1\t1\t1"]
    with open(path, "w") as f:
        f.write("\n".join([header, *rows]) + "\n")
    from perilscope.plans.exposure_reports import flag_locations

    got = {r["LOCNAME"]: r for r in flag_locations(read_locations(spark, path, fmt="tsv")).collect()}
    assert got["Street 1"]["EQCV3VAL"] is None and got["Street 1"]["Issue"] is None
    assert got["Street 2 "]["EQCV1VAL"] is None and got["Street 2 "]["Issue"] == "no_values"
    assert got["Street 3"]["LOCNUM"] is None and got["Street 3"]["Issue"] == "no_locnum"


def test_curve_csv_export_with_index(spark, small_dir, scratch_dir):
    from perilscope.plans.curve_reports import full_oep_curve
    from perilscope.sources.sinks import write_csv

    curve = full_oep_curve(spark, small_dir)
    path = os.path.join(scratch_dir, "curve_csv")
    write_csv(curve, path, with_index=True, index_order=[F.asc("LobName"), F.asc("Rank")])
    back = spark.read.option("header", True).option("inferSchema", True).csv(path)
    assert back.columns == ["index", *curve.columns]
    rows = back.orderBy("index").collect()
    assert [r["index"] for r in rows] == list(range(curve.count()))
    keys = [(r["LobName"], r["Rank"]) for r in rows]
    assert keys == sorted(keys)


def test_country_check(spark, small_dir):
    from perilscope.plans.event_reports import CountryFinding, report_country, resolve_country

    rows = report_country(spark, small_dir)
    countries = {r["Country"] for r in rows.collect()}
    assert resolve_country(rows, "XX") == "XX"
    if len(countries) > 1:
        with pytest.raises(CountryFinding):
            resolve_country(rows)
    assert resolve_country(rows, strict=False) in countries


def test_jdbc_load_checks_targets_before_connecting(spark, small_dir):
    from perilscope.sources.sinks import load_shards_jdbc

    rows = exp.eqdet_rows(tables.locations(spark, small_dir), tables.load_columns(spark, small_dir), shard_size=40)
    # Made-up database address; the shard count check fails before any connection is made.
    with pytest.raises(TargetCountError):
        load_shards_jdbc(rows, "eqdet", ["jdbc:example://db0"], {})


def test_quarantine_stream_restart(spark, small_dir, scratch_dir):
    from perilscope.operators.quality import flag_losses
    from perilscope.streaming.incremental import run_streaming_quarantine

    src = os.path.join(scratch_dir, "incoming")
    gu = spark.read.parquet(tables.table_path(small_dir, "gu_losses"))
    first, second = gu.randomSplit([0.6, 0.4], seed=3)
    first.write.parquet(os.path.join(src, "a"))
    table = os.path.join(scratch_dir, "quarantine")
    run_streaming_quarantine(spark, os.path.join(src, "a"), table)
    second.write.parquet(os.path.join(src, "b_tmp"))
    for f in os.listdir(os.path.join(src, "b_tmp")):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(src, "b_tmp", f), os.path.join(src, "a", "b_" + f))
    got = run_streaming_quarantine(spark, os.path.join(src, "a"), table)
    want = flag_losses(tables.gu(spark, small_dir)).where(F.col("Issue").isNotNull())
    assert_same_rows(got.collect(), want.collect())
    clean = spark.read.parquet(os.path.join(table, "conformed", "batch=*"))
    assert clean.count() + got.count() == gu.count()
