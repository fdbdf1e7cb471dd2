"""Differences between two versions of a large table that hardly differ."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from perilscope.session import reliable_checkpoint

#: Ranges into which the keys are dealt, as a power of two.
RANGE_BITS = 16


def _digests(columns: Sequence[str]) -> list[Column]:
    """Four numbers of 32 bits for a row; null differs from every value, whatever column it is in."""
    nulls = F.concat(*[F.isnull(F.col(f"`{c}`")).cast("int").cast("string") for c in columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *[F.col(f"`{c}`") for c in columns]) for seed in (1, 2)]
    return [x for h in hashes for x in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned(h, 32))]


def changed_rows(old: DataFrame, new: DataFrame, keys: Sequence[str], range_bits: int = RANGE_BITS) -> DataFrame:
    """Each distinct row whose number of copies differs, with ``OldCopies`` and ``NewCopies``.

    Both versions have the same columns. Rows are equal if all columns are; null equals null and NaN equals NaN. Their
    order does not matter.

    ``keys`` deal the rows into ranges, and each range gets a fingerprint that the order of its rows does not touch: the
    number of rows and sums of their hash values. Only rows of ranges whose fingerprints differ are compared one by one,
    so name keys that changed rows have in common. Two equal versions are scanned once, and no row of them is shuffled.
    """
    span = F.pmod(F.xxhash64(*keys), F.lit(1 << range_bits)).cast("int")

    def fingerprints(version: DataFrame) -> DataFrame:
        sums = [F.sum(d).alias(f"_{i}") for i, d in enumerate(_digests(old.columns))]
        own = version.groupBy(span.alias("_range")).agg(F.count("*").alias("_rows"), *sums)
        return own.select("_range", F.struct("_rows", *[f"_{i}" for i in range(len(sums))]).alias("_print"))

    left, right = fingerprints(old), fingerprints(new).withColumnRenamed("_print", "_other")
    differing = reliable_checkpoint(left.join(right, "_range", "full").where(~F.col("_print").eqNullSafe(F.col("_other"))).select("_range"))

    def suspects(version: DataFrame, before: int) -> DataFrame:
        rows = version.select(*old.columns).withColumn("_range", span).join(F.broadcast(differing), "_range", "left_semi")
        return rows.select(*old.columns, F.lit(before).alias("_old"), F.lit(1 - before).alias("_new"))

    counts = suspects(old, 1).unionByName(suspects(new, 0)).groupBy(*old.columns).agg(F.sum("_old").alias("OldCopies"), F.sum("_new").alias("NewCopies"))
    return counts.where("OldCopies != NewCopies")
