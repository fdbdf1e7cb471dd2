"""Insured value near every location, by great-circle distance.

Positions become points in space, where a distance along the sphere is a straight one, so poles and the 180th
meridian need no care. Points are summed by position and put into cubes several times as wide as the reach. Each
point also goes to the cubes next to its own that it can reach, so that every point finds all others near it in its
own cube: few copies are shuffled, however densely the points lie.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS = 6371008.8
AXES = ("x", "y", "z")
#: Side of a cube as a multiple of the reach: wider ones take fewer copies of points, but more comparisons.
CUBE = 4


def _squares(of) -> Column:
    total = F.lit(0.0)
    for axis in AXES:
        total = total + of(axis) * of(axis)
    return total


def in_reached_cubes(points: DataFrame, reach: float) -> DataFrame:
    """``points`` once for each cube that lies within ``reach`` of them, numbered along the axes."""
    for a in AXES:
        # A little more than the reach, so that rounding loses no point at its very edge.
        low, high = (F.floor((F.col(a) + end * reach * 1.000001) / (CUBE * reach)) for end in (-1, 1))
        points = points.withColumn(f"cube_{a}", F.explode(F.sequence(low, high)))
    return points


def accumulate(locations: DataFrame, metres: float = 500.0) -> DataFrame:
    """LOCNUM, TIV, Neighbours (other locations within ``metres``) and AccumulatedTIV (with the location's own).

    ``locations`` has LOCNUM, TIV, LATITUDE and LONGITUDE. Rows without a valid position, or at 0/0, are left out.
    """
    reach = 2 * EARTH_RADIUS * math.sin(metres / 2 / EARTH_RADIUS)
    rows = locations.where(F.col("LATITUDE").between(-90, 90) & F.col("LONGITUDE").between(-180, 180) & ((F.col("LATITUDE") != 0) | (F.col("LONGITUDE") != 0)))
    lat, lon = F.radians("LATITUDE"), F.radians("LONGITUDE")
    place = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = rows.groupBy("LATITUDE", "LONGITUDE").agg(F.count("*").alias("n"), F.sum("TIV").alias("v"))
    points = points.withColumns({a: c * EARTH_RADIUS for a, c in place.items()})

    own = points.select("LATITUDE", "LONGITUDE", *AXES, *[F.floor(F.col(a) / (CUBE * reach)).alias(f"cube_{a}") for a in AXES])
    others = in_reached_cubes(points, reach).select("n", "v", *[F.col(a).alias(f"o_{a}") for a in AXES], *[f"cube_{a}" for a in AXES])
    pairs = own.join(others, [f"cube_{a}" for a in AXES]).where(_squares(lambda a: F.col(a) - F.col(f"o_{a}")) <= reach * reach)
    near = pairs.groupBy("LATITUDE", "LONGITUDE").agg(F.sum("n").alias("n_near"), F.sum("v").alias("v_near"))
    return rows.join(near, ["LATITUDE", "LONGITUDE"]).select("LOCNUM", "TIV", (F.col("n_near") - 1).alias("Neighbours"), F.col("v_near").alias("AccumulatedTIV"))
