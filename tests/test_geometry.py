"""Geometry expressions on small hand-made rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tessera.functions import geometry as G
from tessera.functions.kernels import douglas_peucker, hull_indices, intersection_area
from tessera.sources.wkb import decode_wkb, encode_wkb

SQUARE_WITH_HOLE = "POLYGON ((-1 -1, 1 -1, 1 1, -1 1, -1 -1), (-0.5 0, 0 0.5, 0.5 0, 0 -0.5, -0.5 0))"


def one(spark, expr, wkt=SQUARE_WITH_HOLE):
    df = spark.createDataFrame([(wkt,)], "wkt string").withColumn("g", G.parse_wkt(F.col("wkt")))
    return df.select(expr(F.col("g")).alias("v")).first()["v"]


def test_parse_is_free_of_case_and_spacing(spark):
    rows = [("polygon((0 0,1 0,1 1,0 0))",), ("  POLYGON (( 0 0 , 1 0, 1 1 ,0 0 ) ) ",), ("MultiPolygon (((0 0, 1 0, 1 1, 0 0)))",)]
    df = spark.createDataFrame(rows, "wkt string").select(G.parse_wkt(F.col("wkt")).alias("g"))
    kinds = [r["g"]["kind"] for r in df.collect()]
    assert kinds == ["POLYGON", "POLYGON", "MULTIPOLYGON"]


@pytest.mark.parametrize("bad", [
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",  # ring not closed (made-up bad input)
    "POLYGON ((0 0, 1 0, 0 0))",  # too few vertices
    "POLYGON ((0 0, 1 0, 1 1, 0 0)",  # truncated
    "POLYGON EMPTY", None, "", "CIRCLE (0 0, 1)",
])
def test_unparsable_text_gives_null(spark, bad):
    df = spark.createDataFrame([(bad,)], "wkt string").select(G.parse_wkt(F.col("wkt")).alias("g"))
    assert df.first()["g"] is None


def test_empty_is_kept_when_asked(spark):
    df = spark.createDataFrame([("LINESTRING EMPTY",)], "wkt string").select(
        G.parse_wkt(F.col("wkt"), ("LINESTRING",), allow_empty=True).alias("g"))
    g = df.first()["g"]
    assert g["kind"] == "LINESTRING" and g["parts"] == []


def test_area_with_hole(spark):
    assert one(spark, G.area) == pytest.approx(3.5)


@pytest.mark.parametrize("x,y,covers,strict", [
    (0.75, 0.75, True, True), (0.0, 0.0, False, False), (1.0, 1.0, True, False), (0.5, 0.0, True, False),
    (1.0, 0.3, True, False), (2.0, 0.0, False, False), (0.1, 0.1, False, False),
])
def test_point_in_polygon_with_hole(spark, x, y, covers, strict):
    c = one(spark, lambda g: G.covers_point(G.segments(g), F.lit(x), F.lit(y)))
    s = one(spark, lambda g: G.contains_point_strict(G.segments(g), F.lit(x), F.lit(y)))
    assert (c, s) == (covers, strict)


def test_centroid_and_length(spark):
    c = one(spark, G.centroid, "POLYGON ((0 0, 4 0, 4 2, 0 2, 0 0))")
    assert (c["x"], c["y"]) == pytest.approx((2.0, 1.0))
    assert one(spark, G.length, "LINESTRING (0 0, 3 4, 3 5)") == pytest.approx(6.0)
    c = one(spark, G.centroid, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (0 0, 0 2, 2 2, 2 0, 0 0))")
    assert (c["x"], c["y"]) == pytest.approx((7 / 3, 7 / 3))


def test_distance_to_polygon_area(spark):
    d = one(spark, lambda g: G.point_area_distance(G.segments(g), F.lit(3.0), F.lit(0.0)))
    assert d == pytest.approx(2.0)
    assert one(spark, lambda g: G.point_area_distance(G.segments(g), F.lit(0.8), F.lit(0.8))) == 0.0


def _seg(a, b, c, d):
    return F.struct(F.lit(a).alias("x1"), F.lit(b).alias("y1"), F.lit(c).alias("x2"), F.lit(d).alias("y2"))


def test_segments_intersect_and_cross(spark):
    s = _seg
    df = spark.range(1).select(
        G.segments_intersect(s(0.0, 0.0, 2.0, 2.0), s(0.0, 2.0, 2.0, 0.0)).alias("x"),
        G.segments_intersect(s(0.0, 0.0, 1.0, 0.0), s(1.0, 0.0, 2.0, 1.0)).alias("touch"),
        G.segments_cross(s(0.0, 0.0, 1.0, 0.0), s(1.0, 0.0, 2.0, 1.0)).alias("touch_cross"),
        G.segments_intersect(s(0.0, 0.0, 1.0, 0.0), s(0.0, 1.0, 1.0, 1.0)).alias("apart"),
    ).first()
    assert (df["x"], df["touch"], df["touch_cross"], df["apart"]) == (True, True, False, False)


def test_self_crossing_ring_is_flagged(spark):
    bow = "POLYGON ((0 0, 2 2, 2 0, 0 2, 0 0))"  # made-up bow-tie ring
    assert one(spark, G.rings_simple, bow) is False
    assert one(spark, G.rings_simple) is True


def test_wkt_round_trip(spark):
    w = one(spark, G.to_wkt)
    assert w.startswith("POLYGON ((-1.0 -1.0, 1.0 -1.0")
    df = spark.createDataFrame([(w,)], "wkt string").select(G.area(G.parse_wkt(F.col("wkt"))).alias("a"))
    assert df.first()["a"] == pytest.approx(3.5)


def test_wkb_round_trip_both_byte_orders():
    g = {"kind": "MULTIPOLYGON", "parts": [[[{"x": 0.0, "y": 0.0}, {"x": 1.0, "y": 0.0}, {"x": 1.0, "y": 1.0},
                                           {"x": 0.0, "y": 0.0}]]]}
    le = encode_wkb(g)
    assert decode_wkb(le) == g
    # the same polygon written big-endian by hand
    import struct
    be = struct.pack(">BII", 0, 6, 1) + struct.pack(">BIII", 0, 3, 1, 4) + struct.pack(
        ">8d", 0.0, 0.0, 1.0, 0.0, 1.0, 1.0, 0.0, 0.0)
    assert decode_wkb(be) == g
    assert decode_wkb(le[:-3]) is None
    assert decode_wkb(le + b"\x00") is None


def test_hull_and_douglas_peucker():
    xs = np.array([0, 2, 2, 0, 1, 1, 2])
    ys = np.array([0, 0, 2, 2, 1, 0, 1])
    idx = hull_indices(xs.astype(float), ys.astype(float))
    assert [(xs[i], ys[i]) for i in idx] == [(0, 0), (2, 0), (2, 2), (0, 2)]
    keep = douglas_peucker(np.array([0, 1, 2, 3.0]), np.array([0, 0.1, -0.1, 0.0]), 0.5)
    assert keep == [0, 3]


def test_intersection_area_kernel():
    def sq(x0, y0, x1, y1, ccw=True):
        p = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
        p = p if ccw else p[::-1]
        return [dict(x1=a[0], y1=a[1], x2=b[0], y2=b[1]) for a, b in zip(p, p[1:])]

    assert intersection_area(sq(0, 0, 2, 2), sq(1, 1, 3, 3)) == pytest.approx(1)
    assert intersection_area(sq(0, 0, 2, 2), sq(2, 0, 3, 3)) == pytest.approx(0)
    assert intersection_area(sq(0, 0, 4, 4) + sq(1, 1, 3, 3, False), sq(0, 0, 2, 2)) == pytest.approx(3)
    assert intersection_area(sq(0, 0, 2, 2), sq(0, 1, 2, 3)) == pytest.approx(2)


def test_sql_functions(spark):
    from tessera.functions.sql import drop_sql_functions, register_sql_functions
    register_sql_functions(spark)
    r = spark.sql(
        "SELECT st_x(st_point(1.5, 2.5)) AS x, st_y(st_point(1.5, 2.5)) AS y, "
        "st_num_points(st_polygon_from_envelope(0, 0, 2, 3)) AS n, st_xmax(st_polygon_from_envelope(0, 0, 2, 3)) AS xm, "
        "st_in_box(1, 1, 0, 0, 2, 2) AS inb, st_distance_xy(0, 0, 3, 4) AS d, "
        "st_geohash(-122.3959313, 37.7912976, 5) AS gh").first()
    assert (r["x"], r["y"], r["n"], r["xm"], r["inb"], r["d"], r["gh"]) == (1.5, 2.5, 5, 2.0, True, 5.0, "9q8yy")
    drop_sql_functions(spark)
