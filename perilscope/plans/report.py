"""The whole report run: EP, PLT and STATS at line and portfolio level for both
perspectives, written as one labelled folder tree, resumable after a stop.

Each loss folder is scanned once, for its line PLT (plus a one-column scan of
location names when the country is not given). The line PLT's keys contain
those of every other report (event occurrence, line, period), so every other
slice is derived from the written line PLT; nothing is kept on executors.
Row counts and totals are observed while a slice is written.

Layout: ``<output>/<prefix><country>/<EP|PLT|STATS>/<Lob|Portfolio>/<GU|GR>/``;
EP by line is partitioned into one file set per line. Timestamps are stored
at millisecond precision and ids as decimal(38,0).

A run overwrites earlier output of the report. A resumed run (same inputs,
settings and country, recorded in ``_run``) keeps every slice that the stopped
run noted as finished and rewrites the others in overwrite mode, so leftovers
of a stopped attempt (uncommitted ``_temporary`` files or a half-written
folder) never mix with new output. With the line PLT finished, it reads no raw
losses.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import warnings
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from perilscope.functions.columns import country_of
from perilscope.operators import plt as plt_ops
from perilscope.operators import stats as stats_ops
from perilscope.plans import loss_reports, tables
from perilscope.plans.event_reports import CountryFinding, resolve_country
from perilscope.session import work_dir
from perilscope.settings import ReportSettings
from perilscope.sources import read_losses, read_perspectives
from perilscope.sources.releases import Releases, file_system, read_small_text, write_small_text

DEFAULT = ReportSettings()
#: The PLT comes first: the other products of a perspective are derived from its line PLT.
PRODUCTS = ("PLT", "EP", "STATS")
LEVELS = ("Lob", "Portfolio")
PERSPECTIVES = ("GU", "GR")
MANIFEST = "Product string, Level string, Perspective string, RowCount bigint, TotalLoss double, Country string, Resumed boolean"

MILLIS_TIMESTAMPS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MILLIS"}
#: A task reads so few losses that it sorts them in memory.
SMALL_READS = {"spark.sql.files.maxPartitionBytes": "32m"}


class ReportInterrupted(RuntimeError):
    """Raised when a run is stopped on purpose after a number of slices."""


@dataclass(frozen=True)
class Slice:
    product: str
    level: str
    perspective: str

    @property
    def name(self) -> str:
        return f"{self.product}_{self.level}_{self.perspective}"


def all_slices() -> list[Slice]:
    """Every slice, in an order in which each follows the line PLT that it is derived from."""
    return [Slice(p, l, v) for l in LEVELS for v in PERSPECTIVES for p in PRODUCTS]


def _input_state(spark: SparkSession, path: str) -> str:
    """Digest of the names, sizes and times of an input's files, so that changed data is another run."""
    fs, p = file_system(spark, path)
    files, found = fs.listFiles(p, True), []
    while files.hasNext():
        f = files.next()
        found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def slice_rows(spark: SparkSession, sl: Slice, losses_path: str, root: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Rows of one slice: the line PLT from the raw losses, any other slice from the line PLT written below ``root``."""
    line_plt = Slice("PLT", "Lob", sl.perspective)
    if sl == line_plt:
        return plt_ops.plt_by_lob_in_order(read_losses(spark, losses_path))
    plt = plt_ops.with_plain_ids(spark.read.parquet(slice_path(root, line_plt)))
    if sl.product == "PLT":
        return plt_ops.plt_portfolio(plt)
    if sl.product == "STATS":
        return stats_ops.lob_stats(plt, s.periods, (), s.lob_names) if sl.level == "Lob" else stats_ops.portfolio_stats(plt, s.periods)
    # The PLT rows are partial event sums, so summing them per event key gives event losses.
    if sl.level == "Lob":
        # Sums over events and over periods both need the rows of a period together: shuffled once, they serve both.
        plt = plt.select("LobName", "PeriodId", "EventId", "EventDate", "Loss").repartition("PeriodId")
    ep = loss_reports.ep_by_lob_from if sl.level == "Lob" else loss_reports.ep_portfolio_from
    return ep(plt, s, by=()).drop("pos")


def write_slice(rows: DataFrame, path: str, sl: Slice) -> dict:
    """Replace the slice's folder; return its RowCount and TotalLoss, observed during the write."""
    seen = Observation()
    total = F.max(F.lit(None)) if sl.product == "EP" else F.sum("AAL" if sl.product == "STATS" else "Loss")
    writer = rows.observe(seen, F.count(F.lit(1)).alias("RowCount"), total.cast("double").alias("TotalLoss")).write.mode("overwrite")
    if sl.product == "EP" and sl.level == "Lob":
        writer = writer.partitionBy("LobName")
    writer.parquet(path)
    return seen.get


def stopped_country(spark: SparkSession, folder: str, prefix: str, inputs: list) -> str | None:
    """The country found by an earlier run on the same inputs, from the report folders below ``folder``."""
    fs, path = file_system(spark, folder)
    for report_folder in fs.listStatus(path) if fs.exists(path) else []:
        run = json.loads(read_small_text(spark, f"{report_folder.getPath().toString()}/_run") or "{}")
        signature = json.loads(run.get("signature", "{}"))
        if signature.get("inputs") == inputs and not run.get("country_given", True) and report_folder.getPath().getName() == prefix + signature["country"]:
            return signature["country"]
    return None


def find_country(spark: SparkSession, gu_path: str, gr_path: str, strict: bool) -> str:
    """The country that most location names begin with; several countries give a warning, or an error if ``strict``."""
    losses = read_perspectives(spark, gu_path, gr_path)
    try:
        return resolve_country(losses.groupBy(country_of("LocationName").alias("Country")).agg(F.count("*").alias("Rows")))
    except CountryFinding as finding:
        if strict or finding.largest is None:
            raise
        warnings.warn(f"{finding}; using {finding.largest!r}", stacklevel=3)
        return finding.largest


class SessionSettings:
    """Spark settings that hold for the duration of a run."""

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark, self.settings = spark, settings

    def __enter__(self):
        self.before = {key: self.spark.conf.get(key, None) for key in self.settings}
        for key, value in self.settings.items():
            self.spark.conf.set(key, value)

    def __exit__(self, *exc):
        for key, value in self.before.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)


def run_report(
    spark: SparkSession,
    gu_path: str,
    gr_path: str,
    output_folder: str,
    s: ReportSettings = DEFAULT,
    country: str | None = None,
    strict_country: bool = False,
    prefix: str = "",
    stop_after: int | None = None,
    on_slice: Callable[[Slice], None] | None = None,
    parallel_slices: int = 6,
    resume: bool = False,
    order: Sequence[Slice] | None = None,
) -> DataFrame:
    """Run (or resume) the report and return its manifest with a ``Resumed`` column.

    ``country`` overrides the country found in the data. Data naming more than
    one country is reported as a warning (or an error with ``strict_country``).
    ``stop_after`` stops the run after that many newly written slices (used to
    exercise resumption); slices are then written one at a time, otherwise
    up to ``parallel_slices`` slice jobs run at once. ``order`` changes the order of
    the slices; a perspective's line PLT must come before its others.

    By default every slice is written in overwrite mode, replacing earlier
    output of the report. With ``resume`` a stopped run is continued: a fresh
    run records its signature (inputs with their files' sizes and times,
    settings, country) and a new run id in ``<root>/_run``, and notes every
    slice that it has finished, with its totals, under that id. When the
    signature matches, slices noted under the recorded id are kept; any other
    slice, also one that an earlier run finished, is rewritten in overwrite mode.
    """
    folder = output_folder.rstrip("/")
    paths = dict(zip(PERSPECTIVES, (gu_path, gr_path)))
    inputs = [[path, _input_state(spark, path)] for path in paths.values()]
    given = country is not None
    if resume and not given and not strict_country:
        country = stopped_country(spark, folder, prefix, inputs)
    country = country or find_country(spark, gu_path, gr_path, strict_country)
    root = f"{folder}/{prefix}{country}"
    signature = json.dumps({"inputs": inputs, "country": country, "settings": repr(s)}, sort_keys=True)
    recorded = json.loads(read_small_text(spark, f"{root}/_run") or "{}") if resume else {}
    same_run = recorded.get("signature") == signature
    run_id = recorded["id"] if same_run else uuid.uuid4().hex
    if not same_run:
        write_small_text(spark, f"{root}/_run", json.dumps({"signature": signature, "id": run_id, "country_given": given}))
    finished = {sl: f"{root}/_finished/{run_id}/{sl.name}" for sl in all_slices()}
    kept = {sl: read_small_text(spark, path) for sl, path in finished.items()} if same_run else {}
    totals = {sl: json.loads(text) for sl, text in kept.items() if text}
    resumed = set(totals)
    todo = [sl for sl in order or all_slices() if sl not in resumed]

    def write(sl: Slice) -> None:
        totals[sl] = write_slice(slice_rows(spark, sl, paths[sl.perspective], root, s), slice_path(root, sl), sl)
        write_small_text(spark, finished[sl], json.dumps(totals[sl]))
        if on_slice:
            on_slice(sl)

    with SessionSettings(spark, MILLIS_TIMESTAMPS | SMALL_READS):
        if stop_after is not None:
            for sl in todo[:stop_after]:
                write(sl)
            if stop_after < len(todo):
                raise ReportInterrupted(f"stopped after {stop_after} slices")
        else:
            first = [sl for sl in todo if (sl.product, sl.level) == ("PLT", "Lob")]
            with ThreadPoolExecutor(max_workers=max(1, parallel_slices)) as pool:
                for group in (first, [sl for sl in todo if sl not in first]):
                    list(pool.map(write, group))
    rows = [(sl.product, sl.level, sl.perspective, totals[sl]["RowCount"], totals[sl]["TotalLoss"], country, sl in resumed) for sl in all_slices()]
    return spark.createDataFrame(rows, MANIFEST)


def slice_path(root: str, sl: Slice) -> str:
    return f"{root}/{sl.product}/{sl.level}/{sl.perspective}"


def publish_report(spark: SparkSession, gu_path: str, gr_path: str, address: str, s: ReportSettings = DEFAULT, **options) -> DataFrame:
    """Run the report and show it at ``address`` once all its slices are complete; return its manifest.

    ``options`` go to :func:`run_report`. Each run has a folder of its own below ``address``, and one small record, which
    appears last, names the one that is shown. Earlier reports stay for readers that have them open, until their owner
    clears them. A run that fails changes nothing for readers.
    """
    folder = f"{address.rstrip('/')}/runs/{uuid.uuid4().hex}"
    manifest = run_report(spark, gu_path, gr_path, folder, s, **options)
    root = f"{folder}/{options.get('prefix', '')}{manifest.first()['Country']}"
    Releases(spark, f"{address.rstrip('/')}/shown").add(root)
    return manifest


def open_report(spark: SparkSession, address: str) -> str:
    """The folder of the report shown at ``address``; a reader that keeps to it sees that report to the end.

    Its slices are found with :func:`slice_path`.
    """
    root = next(Releases(spark, f"{address.rstrip('/')}/shown").newest_first(), None)
    if root is None:
        raise FileNotFoundError(f"no report has been published at {address}")
    return root


def report_bundle(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT) -> DataFrame:
    """Run the whole report into a fresh folder under the checkpoint folder; return the manifest."""
    out = work_dir(spark, f"report_bundle/{uuid.uuid4().hex}")
    manifest = run_report(spark, tables.table_path(data_dir, "gu_losses"), tables.table_path(data_dir, "gr_losses"), out, s)
    return manifest.drop("Resumed")


def report_restart(spark: SparkSession, data_dir: str, s: ReportSettings = DEFAULT, stop_after: int = 5) -> DataFrame:
    """Stop a report run after ``stop_after`` slices, start it again, and return the resumed manifest."""
    out = work_dir(spark, f"report_restart/{uuid.uuid4().hex}")
    gu_path, gr_path = tables.table_path(data_dir, "gu_losses"), tables.table_path(data_dir, "gr_losses")
    try:
        run_report(spark, gu_path, gr_path, out, s, stop_after=stop_after)
    except ReportInterrupted:
        pass
    return run_report(spark, gu_path, gr_path, out, s, resume=True)
