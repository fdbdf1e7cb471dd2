"""Exposure location file: tab-separated text with a header, or Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from perilscope.schemas import LOCATION_REQUIRED, LOCATION_SCHEMA
from perilscope.sources.common import conform, read_table, require_columns


def read_locations(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Read the location file with the declared schema.

    ``fmt`` is ``"tsv"`` for the tab-separated delivery (header, declared
    types, no inference) or ``"parquet"``; by default it follows the file
    suffix. Columns beyond the declared ones are carried through unchanged.
    A file without LOCNUM or one of the six coverage value columns is rejected.
    """
    if fmt is None:
        fmt = "tsv" if path.lower().endswith((".tsv", ".txt", ".csv")) else "parquet"
    if fmt == "tsv":
        df = (
            spark.read.option("sep", "\t")
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        df = read_table(spark, path)
    require_columns(df, LOCATION_REQUIRED, "location file")
    # Text values that do not parse become null and are named in a column of their own, which the ingest rules flag.
    return conform(df, LOCATION_SCHEMA, keep_extra=True, lenient=(fmt == "tsv"))

