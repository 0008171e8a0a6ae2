"""Synthetic point and rectangle tables of any size, built with ``spark.range``.

Every value is a function of (row id, seed) through a 64-bit hash, so a
table is reproducible, splits into any number of tasks and needs no driver
state.  Distributions: uniform, gaussian, correlated, anti-correlated
(correlation 0.9 around the diagonal) and ring; rectangles are uniform
corners with uniform sides up to ``rect_size``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DISTRIBUTIONS = ("uniform", "gaussian", "correlated", "anticorrelated", "ring")
RHO = 0.9


def unit(id_col: Column, seed: int, salt: int) -> Column:
    """Uniform value in [0, 1) from (id, seed, salt): 53 bits of a 64-bit hash."""
    h = F.xxhash64(id_col, F.lit(seed), F.lit(salt))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))


def _normal(id_col: Column, seed: int, salt: int) -> Column:
    """Standard normal value (Box-Muller on two hashed uniforms)."""
    u1 = F.greatest(unit(id_col, seed, salt), F.lit(1e-300))
    u2 = unit(id_col, seed, salt + 1)
    return F.sqrt(-2 * F.log(u1)) * F.cos(2 * math.pi * u2)


def generate_points(spark: SparkSession, n: int, distribution: str, extent: tuple[float, float, float, float],
                    seed: int = 1, partitions: int | None = None) -> DataFrame:
    """``n`` points ``(id, x, y)`` of a distribution inside ``extent`` (x0, y0, x1, y1)."""
    if distribution not in DISTRIBUTIONS:
        raise ValueError(f"unknown distribution {distribution!r}; choose from {DISTRIBUTIONS}")
    x0, y0, x1, y1 = extent
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    i = F.col("id")
    if distribution == "uniform":
        u, v = unit(i, seed, 1), unit(i, seed, 2)
    elif distribution == "gaussian":
        u = F.lit(0.5) + _normal(i, seed, 1) / 6
        v = F.lit(0.5) + _normal(i, seed, 3) / 6
    elif distribution in ("correlated", "anticorrelated"):
        u = unit(i, seed, 1)
        noise = _normal(i, seed, 3) * math.sqrt(1 - RHO * RHO) / 6
        base = u if distribution == "correlated" else 1 - u
        v = base * RHO + (1 - RHO) * 0.5 + noise
    else:
        ang = 2 * math.pi * unit(i, seed, 1)
        rad = F.lit(0.4) + F.lit(0.05) * unit(i, seed, 2)
        u = F.lit(0.5) + rad * F.cos(ang)
        v = F.lit(0.5) + rad * F.sin(ang)
    u = F.least(F.greatest(u, F.lit(0.0)), F.lit(1.0))
    v = F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0))
    return ids.select("id", (F.lit(x0) + u * (x1 - x0)).alias("x"), (F.lit(y0) + v * (y1 - y0)).alias("y"))


def generate_rectangles(spark: SparkSession, n: int, extent: tuple[float, float, float, float], rect_size: float,
                        seed: int = 1) -> DataFrame:
    """``n`` rectangles ``(id, xmin, ymin, xmax, ymax)`` with uniform lower-left
    corners and sides uniform in [0, rect_size), clipped to the extent."""
    x0, y0, x1, y1 = extent
    pts = generate_points(spark, n, "uniform", extent, seed)
    w = unit(F.col("id"), seed, 7) * rect_size
    h = unit(F.col("id"), seed, 8) * rect_size
    return pts.select("id", F.col("x").alias("xmin"), F.col("y").alias("ymin"),
                      F.least(F.col("x") + w, F.lit(x1)).alias("xmax"), F.least(F.col("y") + h, F.lit(y1)).alias("ymax"))
