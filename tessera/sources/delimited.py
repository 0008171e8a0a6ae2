"""Delimited text with coordinates at a column offset.

Lines are read as text and split with the delimiter, so any single-character
delimiter works (comma, tab, pipe, semicolon and the other punctuation marks
shape files use); the coordinate fields become doubles and the other fields
are kept, in order, as one tab-joined text.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as G


def read_delimited_points(spark: SparkSession, path: str, delimiter: str, x_offset: int, y_offset: int) -> DataFrame:
    """Rows ``(x, y, attrs)`` from delimited lines; empty and missing coordinate fields give null."""
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    fields = F.split(F.col("value"), re.escape(delimiter), -1)

    def num(i: int):
        v = F.try_element_at(fields, F.lit(i + 1))
        return F.when(v != "", v.try_cast("double"))

    others = F.filter(F.transform(fields, lambda f, i: F.struct(f.alias("f"), i.alias("i"))),
                      lambda s: (s["i"] != x_offset) & (s["i"] != y_offset))
    attrs = F.array_join(F.transform(others, lambda s: s["f"]), "\t")
    return spark.read.text(path).select(num(x_offset).alias("x"), num(y_offset).alias("y"), attrs.alias("attrs"))


def read_delimited_shapes(spark: SparkSession, path: str, delimiter: str, offset: int, kind: str = "POINT") -> DataFrame:
    """Shapes from coordinate lists starting at ``offset``: a point (x, y), a box
    (x1, y1, x2, y2) or a line / polygon ring from all remaining pairs; other
    fields kept as ``attrs``."""
    fields = F.split(F.col("value"), re.escape(delimiter), -1)
    coords = F.slice(fields, offset + 1, F.size(fields))
    nums = F.transform(coords, lambda c: c.try_cast("double"))
    pts = F.transform(F.sequence(F.lit(0), (F.size(nums) / 2).cast("int") - 1),
                      lambda i: F.struct(F.element_at(nums, 2 * i + 1).alias("x"), F.element_at(nums, 2 * i + 2).alias("y")))
    if kind == "POINT":
        geom = G.st_point(F.element_at(nums, 1), F.element_at(nums, 2))
    elif kind == "RECTANGLE":
        geom = G.st_polygon_from_envelope(F.element_at(nums, 1), F.element_at(nums, 2), F.element_at(nums, 3),
                                          F.element_at(nums, 4))
    elif kind == "LINESTRING":
        geom = F.struct(F.lit("LINESTRING").alias("kind"), F.array(F.array(pts)).alias("parts"))
    elif kind == "POLYGON":
        geom = F.struct(F.lit("POLYGON").alias("kind"), F.array(F.array(pts)).alias("parts"))
    else:
        raise ValueError(f"unsupported shape kind {kind!r}")
    attrs = F.array_join(F.slice(fields, 1, offset), "\t") if offset > 0 else F.lit("")
    return spark.read.text(path).select(geom.alias("geom"), attrs.alias("attrs"))
