"""Cell joins against brute force on small made-up rows, at several cell sizes."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators import joins
from tessera.operators.joins import (
    approx_knn_join, box_pairs, knn_join, point_distance_join, point_polygon_join, point_polygon_probe, polygon_point_counts,
)

# Made-up polygons: a square with a hole, a concave "L", two squares sharing an
# edge, and a thin triangle.
POLYGONS = [
    (1, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 1 3, 3 3, 3 1, 1 1))"),
    (2, "POLYGON ((5 0, 9 0, 9 1, 6 1, 6 4, 5 4, 5 0))"),
    (3, "POLYGON ((0 5, 2 5, 2 7, 0 7, 0 5))"),
    (4, "POLYGON ((2 5, 4 5, 4 7, 2 7, 2 5))"),
    (5, "POLYGON ((5 5, 9 5.5, 5 6, 5 5))"),
]


def _rings(wkt):
    body = wkt[wkt.index("((") + 2: -2]
    return [[tuple(float(v) for v in p.split()) for p in r.split(",")] for r in body.split("), (")]


def _covers(rings, x, y, strict=False):
    on, c = False, 0
    for r in rings:
        for (x1, y1), (x2, y2) in zip(r, r[1:]):
            cr = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cr == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                on = True
            if (y1 > y) != (y2 > y) and cr * (y2 - y1) > 0:
                c += 1
    return (not on and c % 2 == 1) if strict else (on or c % 2 == 1)


def _points():
    rnd = random.Random(7)
    pts = [(i, rnd.uniform(-1, 10), rnd.uniform(-1, 8)) for i in range(400)]
    # vertices, edge points and repeated rows
    extra = [(0, 0), (4, 4), (2, 0), (1, 2), (2, 5), (2, 6), (5, 2), (6, 2.5), (0, 0), (2, 6)]
    pts += [(1000 + k, float(x), float(y)) for k, (x, y) in enumerate(extra)]
    pts += [(2000, None, None)]
    return pts


@pytest.fixture(scope="module")
def polys(spark):
    df = spark.createDataFrame(POLYGONS, "pid long, wkt string").withColumn("g", G.parse_wkt(F.col("wkt")))
    df = df.withColumn("segs", G.segments(F.col("g")))
    return G.with_bbox(df, "g").drop("g", "wkt")


@pytest.fixture(scope="module")
def pts(spark):
    return spark.createDataFrame(_points(), "id long, x double, y double")


@pytest.mark.parametrize("size", [0.3, 1.0, 5.0])
@pytest.mark.parametrize("mode", ["covers", "strict"])
def test_point_polygon_join_equals_brute_force(spark, polys, pts, size, mode):
    got = sorted((r["id"], r["pid"]) for r in point_polygon_join(pts, polys, x="x", y="y", mode=mode, size=size)
                 .select("id", "pid").collect())
    want = sorted((i, pid) for i, x, y in _points() if x is not None for pid, w in POLYGONS
                  if _covers(_rings(w), x, y, strict=(mode == "strict")))
    assert got == want


@pytest.mark.parametrize("size", [0.5, 3.0])
def test_probe_left_join_keeps_every_point_once(spark, polys, pts, size):
    res = point_polygon_probe(pts, polys, x="x", y="y", key="pid", mode="strict", how="left", out="pid", size=size)
    got = sorted((r["id"], r["pid"] if r["pid"] is not None else -1) for r in res.select("id", "pid").collect())
    want = []
    for i, x, y in _points():
        hits = [pid for pid, w in POLYGONS if x is not None and _covers(_rings(w), x, y, strict=True)]
        want += [(i, h) for h in hits] or [(i, -1)]
    assert got == sorted(want)


def test_boundary_probe(spark, polys, pts):
    res = point_polygon_probe(pts, polys, x="x", y="y", key="pid", mode="boundary", out="pid", size=1.0)
    got = sorted((r["id"], r["pid"]) for r in res.select("id", "pid").collect())
    want = sorted((i, pid) for i, x, y in _points() if x is not None for pid, w in POLYGONS
                  if _covers(_rings(w), x, y) and not _covers(_rings(w), x, y, strict=True))
    assert got == want


def _boxes(n, seed):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        x, y = rnd.uniform(0, 10), rnd.uniform(0, 10)
        out.append((i, x, y, x + rnd.uniform(0, 2), y + rnd.uniform(0, 2)))
    out.append((n, 1.0, 1.0, 2.0, 2.0))
    out.append((n + 1, 2.0, 2.0, 3.0, 3.0))  # touches the previous box at a corner
    return out


@pytest.mark.parametrize("size", [0.25, 1.5, 20.0])
def test_box_pairs_each_pair_once(spark, size):
    a, b = _boxes(60, 1), _boxes(50, 2)
    left = spark.createDataFrame(a, "l_id long, l_xmin double, l_ymin double, l_xmax double, l_ymax double")
    right = spark.createDataFrame(b, "r_id long, r_xmin double, r_ymin double, r_xmax double, r_ymax double")
    got = sorted((r["l_id"], r["r_id"]) for r in box_pairs(left, right, size=size).select("l_id", "r_id").collect())
    want = sorted((p[0], q[0]) for p in a for q in b if p[1] <= q[3] and q[1] <= p[3] and p[2] <= q[4] and q[2] <= p[4])
    assert got == want


def _cloud(n, seed, spread=10.0):
    rnd = random.Random(seed)
    return [(i, rnd.gauss(0, spread), rnd.gauss(0, spread)) for i in range(n)]


@pytest.mark.parametrize("radius", [0.5, 2.0])
def test_point_distance_join_equals_brute_force(spark, radius):
    s, big = _cloud(40, 3), _cloud(600, 4) + [(999, 0.0, 0.0), (998, 0.0, 0.0)]
    sdf = spark.createDataFrame(s, "sid long, sx double, sy double")
    bdf = spark.createDataFrame(big, "bid long, bx double, by double")
    got = sorted((r["sid"], r["bid"]) for r in point_distance_join(sdf, bdf, radius, sx="sx", sy="sy", lx="bx", ly="by")
                 .select("sid", "bid").collect())
    want = sorted((a[0], b[0]) for a in s for b in big if math.hypot(a[1] - b[1], a[2] - b[2]) <= radius)
    assert got == want


@pytest.mark.parametrize("n_right,k", [(800, 5), (3, 5)])
def test_knn_join_equals_brute_force(spark, n_right, k):
    left = _cloud(30, 5, 20.0) + [(500, 300.0, 300.0)]  # one point far from everything
    right = _cloud(n_right, 6)
    ldf = spark.createDataFrame(left, "lid long, lx double, ly double")
    rdf = spark.createDataFrame(right, "rid long, rx double, ry double")
    res = knn_join(ldf, rdf, k, left_key="lid", lx="lx", ly="ly", right_key="rid", rx="rx", ry="ry")
    got = sorted((r["lid"], r["rank"], r["rid"]) for r in res.collect())
    want = []
    for lid, x, y in left:
        order = sorted(right, key=lambda q: (math.hypot(q[1] - x, q[2] - y), q[0]))[:k]
        want += [(lid, i + 1, q[0]) for i, q in enumerate(order)]
    assert got == sorted(want)


def test_approx_knn_join_recall_and_exact_distances(spark):
    left, right = _cloud(50, 8), _cloud(3000, 9)
    ldf = spark.createDataFrame(left, "lid long, lx double, ly double")
    rdf = spark.createDataFrame(right, "rid long, rx double, ry double")
    res = approx_knn_join(ldf, rdf, 5, left_key="lid", lx="lx", ly="ly", right_key="rid", rx="rx", ry="ry").collect()
    pos = {q[0]: (q[1], q[2]) for q in right}
    lpos = {p[0]: (p[1], p[2]) for p in left}
    for r in res:
        assert r["distance"] == pytest.approx(math.dist(lpos[r["lid"]], pos[r["rid"]]))
    assert len({(r["lid"], r["rid"]) for r in res}) == len(res)
    truth = set()
    for lid, x, y in left:
        truth |= {(lid, q[0]) for q in sorted(right, key=lambda q: (math.hypot(q[1] - x, q[2] - y), q[0]))[:5]}
    assert len(truth & {(r["lid"], r["rid"]) for r in res}) / len(truth) >= 0.9


@pytest.mark.parametrize("per_group", [7, 500_000])
def test_points_per_polygon_equal_the_joined_pairs(spark, per_group):
    square = lambda x, y, d: f"(({x} {y}, {x + d} {y}, {x + d} {y + d}, {x} {y + d}, {x} {y}), ({x + 1} {y + 1}, {x + 2} {y + 1}, {x + 2} {y + 2}, {x + 1} {y + 1}))"
    texts = [f"POLYGON {square(k % 5, k % 3, 3 + k % 4)}" for k in range(12)] + [f"MULTIPOLYGON ({square(0, 0, 4)}, {square(40, 30, 5)})", f"POLYGON {square(-500, -500, 1000)}", f"POLYGON {square(900, 900, 4)}"]
    shapes = spark.createDataFrame(list(enumerate(texts)), "id long, wkt string").withColumn("geom", G.parse_wkt(F.col("wkt")))
    shapes = G.with_bbox(shapes.withColumn("segs", G.segments(F.col("geom"))), "geom").select("id", "segs", "xmin", "ymin", "xmax", "ymax")
    points = [(float(x) / 2, float(y) / 2) for x in range(-4, 20) for y in range(-4, 20)] * 2 + [p[1:] for p in _cloud(300, 11)] + [(42.0, 33.0), (None, 1.0), (math.nan, 1.0)]
    points = spark.createDataFrame(points, "x double, y double")
    pairs = point_polygon_join(points.where("not isnan(x)"), shapes, x="x", y="y").groupBy("id").count().collect()
    counted = polygon_point_counts(points, shapes, ["id"], x="x", y="y", per_group=per_group).collect()
    assert {r.id: r.points for r in counted} == {r["id"]: r["count"] for r in pairs} and len(counted) == 14


@pytest.mark.parametrize("bound", [39, 100, 1000])
def test_point_distance_join_shuffles_only_beyond_the_bound(spark, monkeypatch, bound):
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", bound)
    s, big = _cloud(40, 3), _cloud(600, 4)
    found = point_distance_join(spark.createDataFrame(s, "sid long, sx double, sy double"), spark.createDataFrame(big, "bid long, bx double, by double").hint("merge"),
                                2.0, sx="sx", sy="sy", lx="bx", ly="by")
    assert sorted((r.sid, r.bid) for r in found.collect()) == sorted((a[0], b[0]) for a in s for b in big if math.dist(a[1:], b[1:]) <= 2.0)
    assert ("BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()) == (bound >= 40)
