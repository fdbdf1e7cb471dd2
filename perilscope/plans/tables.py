"""Locating and loading the input tables of a data folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.sources import (
    read_external_event_losses,
    read_load_columns,
    read_locations,
    read_losses,
    read_perspectives,
)


def table_path(data_dir: str, name: str) -> str:
    """``<data_dir>/<name>.parquet``: a file or a folder of Parquet parts."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def gu(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_losses(spark, table_path(data_dir, "gu_losses"))


def gr(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_losses(spark, table_path(data_dir, "gr_losses"))


def both(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_perspectives(spark, table_path(data_dir, "gu_losses"), table_path(data_dir, "gr_losses"))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_locations(spark, table_path(data_dir, "locations"), fmt="parquet")


def external(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_external_event_losses(spark, table_path(data_dir, "ext_event_losses"), fmt="parquet")


def load_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_load_columns(spark, table_path(data_dir, "load_columns"))


def per_perspective(spark: SparkSession, data_dir: str, fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``fn`` to each perspective's losses and stack the results under a leading ``Perspective``.

    For aggregations this keeps the perspective label out of the per-row hash
    keys: each table is aggregated on its own and only result rows are tagged.
    """
    parts = [fn(reader(spark, data_dir)).select(F.lit(p).alias("Perspective"), "*") for p, reader in (("GU", gu), ("GR", gr))]
    return parts[0].unionByName(parts[1])
