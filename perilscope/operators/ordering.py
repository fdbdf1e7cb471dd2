"""Global, gap-free row numbering without a single-task window.

Rows are range-partitioned on the order keys and sorted within partitions;
each row's position inside its partition comes from
``monotonically_increasing_id`` (partition index in the upper bits, row index in
the lower 33). The partitioned rows are checkpointed so that recomputation
cannot move a row, and a table of per-partition counts (one row per
partition, so its size is bounded by the partition count) supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perilscope.session import reliable_checkpoint

_LOW_BITS = (1 << 33) - 1


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "RowNo", partitions: int | None = None,
                seed: int = 17) -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (ties in any order), gap-free across partitions.

    A random tie-breaker is appended to the order, so the range bounds can
    split a key that holds many rows over several partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    full = [*order, F.col("_tie")]
    ranged = df.withColumn("_tie", F.rand(seed)).repartitionByRange(n, *full).sortWithinPartitions(*full)
    tagged = reliable_checkpoint(ranged.withColumn("_mid", F.monotonically_increasing_id()).drop("_tie"))
    tagged = tagged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
    )
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_local") + F.lit(1)).cast("bigint")).drop("_mid", "_pid", "_local", "_off")


def with_previous(numbered: DataFrame, position: str, value: str, name: str) -> DataFrame:
    """The ``value`` of the row at ``position - 1`` (null on the first row), by an equi-join on position."""
    prev = numbered.select((F.col(position) + F.lit(1)).alias(position), F.col(value).alias(name))
    return numbered.join(prev, position, "left")
