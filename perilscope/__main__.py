"""Command line: run the whole loss report into a folder tree.

    python -m perilscope --gu <gu folder> --gr <gr folder> --out <folder> [--country NL] [--master local[8]]
"""

from __future__ import annotations

import argparse

from perilscope.plans.report import run_report
from perilscope.session import build_session
from perilscope.settings import ReportSettings


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="perilscope", description="Run the EP, PLT and STATS report for both perspectives.")
    p.add_argument("--gu", required=True, help="ground-up loss folder (Parquet)")
    p.add_argument("--gr", required=True, help="gross loss folder (Parquet)")
    p.add_argument("--out", required=True, help="output folder; the report goes to <out>/<prefix><country>/")
    p.add_argument("--country", default=None, help="country label; by default taken from the location names")
    p.add_argument("--prefix", default="", help="prefix of the report folder name")
    p.add_argument("--speriod", type=int, default=50000, help="periods per sample")
    p.add_argument("--samples", type=int, default=5, help="number of samples")
    p.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    p.add_argument("--resume", action="store_true", help="continue a stopped run of the same report, keeping finished slices")
    a = p.parse_args(argv)
    spark = build_session(a.master)
    settings = ReportSettings(speriod=a.speriod, samples=a.samples)
    run_report(spark, a.gu, a.gr, a.out, settings, country=a.country, prefix=a.prefix, resume=a.resume).orderBy("Product", "Level", "Perspective").show(truncate=False)


if __name__ == "__main__":
    main()
