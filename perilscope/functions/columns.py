"""Scalar column expressions.

All of them are JVM-side expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from perilscope.settings import LOB_NAMES


def clean_loss(c: str | Column = "Loss") -> Column:
    """A loss value with NaN turned into null, so it neither adds nor wins a max."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def to_millis(c: str | Column) -> Column:
    """Timestamp truncated to whole milliseconds (event keys compare at ms precision)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("millisecond", col)


def lob_id_of(name: str | Column = "LobName", lob_names: Sequence[str] = LOB_NAMES) -> Column:
    """Line-of-business id from its exact name; null for any other name."""
    col = F.col(name) if isinstance(name, str) else name
    pairs = []
    for i, n in enumerate(lob_names, start=1):
        pairs += [F.lit(n), F.lit(i)]
    return F.try_element_at(F.create_map(*pairs), col).cast("decimal(38,0)")


def country_of(c: str | Column = "LocationName") -> Column:
    """Text before the first underscore of a location name (the whole name if none)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.substring_index(col, "_", 1)


def round_half_even(c: Column, decimals: int) -> Column:
    """Round a double half-to-even at ``decimals`` places by scaling, as NumPy does."""
    scale = float(10**decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def utc_month(c: str | Column, spark: SparkSession) -> Column:
    """Calendar month of a timestamp in UTC, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC")
    if tz not in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        col = F.to_utc_timestamp(col, tz)
    return F.month(col)


# Decimal type for sums that are compared with each other: such losses carry at most a few decimals.
EXACT = "decimal(38,10)"
# Decimal type that keeps 15 significant digits of any loss from a thousandth up.
FINE = "decimal(38,18)"


def exact(c: str | Column = "Loss", kind: str = EXACT) -> Column:
    """A loss as an exact decimal (NaN as null), so sums do not depend on row order or partitioning."""
    return clean_loss(c).cast(kind)


def exact_sum(c: str | Column = "Loss", kind: str = EXACT) -> Column:
    """Sum of losses in exact decimal arithmetic (use ``.cast("double")`` on the result for reporting)."""
    return F.sum(exact(c, kind))


def stable_sum(c: str | Column = "Loss") -> Column:
    """Sum of losses, the same to the last bit whatever the order of the rows and their partitions.

    Each value is split into whole numbers of 2^30, 1, 2^-30 and 2^-60, which are added as integers and put together
    at the end. What lies below 2^-60 is cut off. Losses up to 10^18 may be summed over billions of rows; a sum beyond
    the range of the integers fails. Null and NaN add nothing, and their sum alone is null.
    """
    rest, parts = clean_loss(c) * F.lit(2.0**-30), []
    for _ in range(4):
        whole = rest.cast("bigint")
        parts.append(F.sum(whole).cast("double"))
        rest = (rest - whole) * F.lit(2.0**30)
    high, ones, low, lowest = parts
    return ((lowest * F.lit(2.0**-60) + low * F.lit(2.0**-30)) + ones) + high * F.lit(2.0**30)
