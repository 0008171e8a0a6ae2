"""Geometry functions in SQL, and the report written with them against the DataFrame jobs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tessera.functions import polygons as P
from tessera.functions.sql_geometry import drop_geometry_functions, register_geometry_functions

FRAME = "POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0), (3 3, 6 3, 6 6, 3 6, 3 3))"
OTHERS = {  # meets the frame, lies wholly in it
    "POINT (1 1)": (True, True), "POINT (4 4)": (False, False), "point(3 4)": (True, True), "LINESTRING (0 0, 9 0)": (True, True),
    "LINESTRING (1 1, 8 8)": (True, False), "LINESTRING (4 4, 5 5)": (False, False), "MULTIPOINT (1 1, 4 4)": (True, False),
    "POLYGON ((1 1, 2 1, 2 2, 1 1))": (True, True), "POLYGON ((3 3, 6 3, 6 6, 3 6, 3 3))": (True, False), "POLYGON ((2 2, 7 2, 7 7, 2 7, 2 2))": (True, False),
    "MULTIPOLYGON (((9 9, 10 9, 10 10, 9 9)))": (True, False), "POLYGON ((20 0, 21 0, 21 1, 20 0))": (False, False)}


def test_functions_in_sql(spark):
    names = register_geometry_functions(spark)
    table = spark.createDataFrame([(w, FRAME) for w in OTHERS], "wkt string, frame string")
    table.selectExpr("wkt", "st_geom_from_text(wkt) AS g", "st_geom_from_text(frame) AS f").createOrReplaceTempView("made_up_shapes")
    found = spark.sql("SELECT wkt, st_intersects(f, g), st_covers(f, g) FROM made_up_shapes").collect()
    assert {r[0]: (r[1], r[2]) for r in found} == OTHERS
    one = spark.sql("""SELECT st_area(f), st_length(f), st_area(st_convex_hull(f)), st_area(st_intersection(f, st_geom_from_text('POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0))'))),
        st_area(st_union(f, st_geom_from_text('POLYGON ((3 3, 6 3, 6 6, 3 6, 3 3))'))), st_is_simple(f), st_geom_from_text('POLYGON ((0 0, 1 1))') IS NULL,
        st_geom_from_geojson('{"type":"Feature","geometry":{"type":"Point","coordinates":[1,2]}}').kind, st_geom_from_geojson('{') IS NULL, st_geom_from_wkb('0102') IS NULL,
        round(st_transform(st_geom_from_text('POINT (180 0)'), 'EPSG:3857').parts[0][0][0].x, 2),
        st_is_simple(st_geom_from_text('POLYGON ((0 0, 1 1, 1 0, 0 1, 0 0))')) FROM made_up_shapes LIMIT 1""").first()
    assert tuple(one) == (72, 48, 81, 15, 81, True, True, "POINT", True, True, 20037508.34, False)
    assert spark.sql("SELECT st_area(st_union_agg(g)) FROM made_up_shapes WHERE g.kind LIKE '%POLYGON'").first()[0] == 26.5
    assert spark.sql("SELECT st_area(st_envelope_agg(g)) FROM made_up_shapes").first()[0] == 210
    drop_geometry_functions(spark)
    for name in names:
        with pytest.raises(AnalysisException):
            spark.sql(f"SELECT {name}(g) FROM made_up_shapes")
    spark.catalog.dropTempView("made_up_shapes")


def test_covers_cuts_only_at_the_boundary_beside_a_shape(monkeypatch):
    turn = np.linspace(0, 2 * np.pi, 2001)[:-1]
    ring = [{"x": float(x), "y": float(y)} for x, y in zip(np.cos(turn), np.sin(turn), strict=True)]
    area = {"kind": "POLYGON", "parts": [[[*ring, ring[0]]]]}
    line = lambda *xy: {"kind": "LINESTRING", "parts": [[[{"x": x, "y": y} for x, y in xy]]]}
    seen, cut = [], P._cut
    monkeypatch.setattr(P, "_cut", lambda segments, *rest: seen.append(len(segments)) or cut(segments, *rest))
    assert P.covers(area, line((0.1, 0.1), (0.2, 0.2))) and not P.covers(area, line((2, 2), (3, 3)))
    assert P.covers(area, line((0.9, 0), (1, 0))) and not P.covers(area, line((0.99, 0), (1.01, 0)))
    assert max(seen) < 100
