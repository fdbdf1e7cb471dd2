"""Exposure queries: ingest checks, coverage rows, load tables and exposure summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.operators import exposure as exp
from perilscope.operators.accumulation import accumulate
from perilscope.operators.quality import write_flagged
from perilscope.plans import tables
from perilscope.schemas import COVERAGE_COLUMNS, LOCATION_REQUIRED, LOCATION_SCHEMA
from perilscope.session import new_folder
from perilscope.settings import ReportSettings
from perilscope.sources.common import MALFORMED
from perilscope.sources.exposure import read_locations
from perilscope.sources.sinks import load_shards_parquet
from perilscope.sources.text import PROBLEM, scan_text

DEFAULT = ReportSettings()
_ALL_VALUES = [*COVERAGE_COLUMNS[1], *COVERAGE_COLUMNS[2]]


def flag_locations(locations: DataFrame) -> DataFrame:
    """Every location row with ``Issue``: no_locnum, repeated, no_values, negative_value or, in text deliveries, malformed_value (first match).

    Of the rows sharing a LOCNUM exactly one stays unflagged: the one with the
    smallest scan id, found by a (map-side combined) ``min`` per LOCNUM and a
    join back, so a LOCNUM with many copies never lands in one window task.
    """
    tagged = locations.withColumn("_rid", F.monotonically_increasing_id())
    keeper = tagged.where(F.col("LOCNUM").isNotNull()).groupBy("LOCNUM").agg(F.min("_rid").alias("_keep"))
    joined = tagged.join(keeper, "LOCNUM", "left")
    no_values = F.lit(True)
    negative = F.lit(False)
    for c in _ALL_VALUES:
        no_values = no_values & (F.col(c).isNull() | (F.col(c) == 0))
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    malformed = F.col(MALFORMED).isNotNull() if MALFORMED in locations.columns else F.lit(False)
    issue = (
        F.when(F.col("LOCNUM").isNull(), F.lit("no_locnum"))
        .when(F.col("_rid") != F.col("_keep"), F.lit("repeated"))
        .when(no_values, F.lit("no_values"))
        .when(negative, F.lit("negative_value"))
        .when(malformed, F.lit("malformed_value"))
    )
    return joined.select(*locations.columns, issue.alias("Issue"))


def exposure_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The location file with declared types and the first broken rule per row; flagged rows go to a quarantine."""
    return write_flagged(flag_locations(tables.locations(spark, data_dir)), new_folder(spark, "exposure_ingest"))


def ingest_location_text(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """:func:`exposure_ingest` for the tab-separated file as it is delivered; the tables are written below ``folder``."""
    return write_flagged(flag_locations(read_locations(spark, path, "tsv")).drop(MALFORMED), folder)


def location_lines(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Every line of the tab-separated location file: loaded, or quarantined with its text and the reason.

    Written below ``folder`` in one pass: loaded rows to ``Quarantine=false``, the others to ``Quarantine=true``.
    """
    return write_flagged(scan_text(spark, path, LOCATION_SCHEMA, "\t", True, LOCATION_REQUIRED), folder, PROBLEM)


def coverage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earthquake coverage rows: three per location with loss type, mode, label and a dense id."""
    return exp.coverage_rows(tables.locations(spark, data_dir), peril=1)


def coverage_rows_ws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windstorm coverage rows, as ``coverage_rows`` does for earthquake."""
    return exp.coverage_rows(tables.locations(spark, data_dir), peril=2)


def target_column_rules(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Which rule fills each target column of both load tables, and with what value."""
    return exp.target_column_rules(tables.load_columns(spark, data_dir), peril=1, currency=s.currency)


#: Columns in which the load targets hold a null although the catalog marks them as not null: a value may be unknown.
UNKNOWN_VALUES = ("VALUEAMT",)
#: Rows of each load table that one target takes.
SHARD_ROWS = {"loccvg": 30000, "eqdet": 10000}


def load_rows(locations: DataFrame, load_columns: DataFrame, table: str, currency: str = "USD") -> tuple[DataFrame, list[str]]:
    """Rows of the load table ``loccvg`` or ``eqdet`` with their ``Shard``, and its columns that take no null."""
    build = exp.loccvg_rows if table == "loccvg" else exp.eqdet_rows
    rejecting = exp.not_null_columns(exp.resolve_rules(load_columns, table, 1, currency))
    rows = build(locations, load_columns, 1, SHARD_ROWS[table], currency)
    return rows, [c for c in rejecting if c in rows.columns and c not in UNKNOWN_VALUES]


def _loaded(spark: SparkSession, data_dir: str, table: str, currency: str, targets: int) -> DataFrame:
    """The rows after one job has replaced the rows of every target in a new folder."""
    rows, not_null = load_rows(tables.locations(spark, data_dir), tables.load_columns(spark, data_dir), table, currency)
    folder = new_folder(spark, f"{table}_load")
    load_shards_parquet(rows, folder, not_null, targets)
    return spark.read.schema(rows.schema).parquet(folder).select(rows.columns)


def loccvg_load(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT, targets: int = 100_000) -> DataFrame:
    """Earthquake coverage rows loaded into the ``loccvg`` columns, a target for every 30,000 rows.

    Nothing is written when there are fewer than that of ``targets``, or when a target would reject a row.
    """
    return _loaded(spark, data_dir, "loccvg", s.currency, targets)


def eqdet_load(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT, targets: int = 100_000) -> DataFrame:
    """One defaulted earthquake-detail row per location loaded into ``eqdet``, a target for every 10,000 rows."""
    return _loaded(spark, data_dir, "eqdet", s.currency, targets)


def _unique_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows sharing a LOCNUM are copies of one location; keep one of each. Rows without a LOCNUM are no copies.
    own = F.when(F.col("LOCNUM").isNull(), F.monotonically_increasing_id())
    return tables.locations(spark, data_dir).withColumn("_own", own).dropDuplicates(["LOCNUM", "_own"]).drop("_own")


def exposure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insured value by country (trimmed, upper case) and peril, with coverage split and location count."""
    loc = _unique_locations(spark, data_dir)
    per = F.explode(F.array(*[
        F.struct(F.lit(p).alias("Peril"), *[F.col(c).alias(f"v{i + 1}") for i, c in enumerate(COVERAGE_COLUMNS[n])])
        for n, p in ((1, "EQ"), (2, "WS"))
    ]))
    long = loc.select(F.upper(F.trim("CNTRYCODE")).alias("Country"), "LOCNUM", per.alias("x")).select("Country", "LOCNUM", "x.*")
    zero = F.lit(0.0)
    out = long.groupBy("Country", "Peril").agg(
        F.countDistinct("LOCNUM").alias("Locations"),
        F.coalesce(F.sum("v1"), zero).alias("Building"),
        F.coalesce(F.sum("v2"), zero).alias("Contents"),
        F.coalesce(F.sum("v3"), zero).alias("BI"),
    )
    return out.withColumn("TIV", F.col("Building") + F.col("Contents") + F.col("BI"))


def account_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insured value (both perils) and location count per account."""
    loc = _unique_locations(spark, data_dir)

    def tiv(peril: int):
        cols = COVERAGE_COLUMNS[peril]
        return F.coalesce(F.col(cols[0]), F.lit(0.0)) + F.coalesce(F.col(cols[1]), F.lit(0.0)) + F.coalesce(F.col(cols[2]), F.lit(0.0))

    return loc.groupBy("ACCNTNUM").agg(
        F.countDistinct("LOCNUM").alias("Locations"),
        F.coalesce(F.sum(tiv(1)), F.lit(0.0)).alias("TIV_EQ"),
        F.coalesce(F.sum(tiv(2)), F.lit(0.0)).alias("TIV_WS"),
    )


def orphan_loss_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loss rows whose LocationId matches no LOCNUM of the exposure file, per location and perspective."""
    per = tables.per_perspective(spark, data_dir, lambda t: t.where(F.col("LocationId").isNotNull())
                                 .groupBy("LocationId").agg(F.count("*").alias("Rows"), F.sum("Loss").alias("Loss")))
    known = tables.locations(spark, data_dir).select(F.col("LOCNUM").alias("LocationId")).where(F.col("LocationId").isNotNull()).distinct()
    return per.join(known, "LocationId", "left_anti").select("Perspective", "LocationId", "Rows", "Loss")


def exposure_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOCNUMs found on more than one row, and whether all copies agree in every column."""
    loc = tables.locations(spark, data_dir).where(F.col("LOCNUM").isNotNull())
    row = F.struct(*[F.col(c) for c in loc.columns])
    return loc.groupBy("LOCNUM").agg(
        F.count("*").alias("Copies"), (F.countDistinct(row) == 1).alias("Identical")
    ).where(F.col("Copies") >= 2)


def exposure_accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earthquake value insured within 500 metres of every location, which one fire or explosion could destroy."""
    value = sum((F.coalesce(F.nanvl(F.col(c), F.lit(0.0)), F.lit(0.0)) for c in COVERAGE_COLUMNS[1]), F.lit(0.0))
    return accumulate(tables.locations(spark, data_dir).distinct().select("LOCNUM", "LATITUDE", "LONGITUDE", value.alias("TIV")))
