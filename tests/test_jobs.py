"""Jobs over the real tables: exact answers against brute force where the
input is small, and the laws each job promises."""

from __future__ import annotations

import json
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import benchmark, inputs, maps, points
from tests.conftest import duck_over
from tests.test_joins import _covers


def _zone_rings(data_dir):
    """Parsable zone polygons per zone_id, parsed in Python (test oracle)."""
    out = {}
    for zid, w in duck_over(data_dir).sql("select zone_id, wkt from taxi_zones").fetchall():
        if w is None:
            continue
        s = re.sub(r" ?([(),]) ?", r"\1", re.sub(r"\s+", " ", w.strip()).upper())
        m = re.match(r"^(POLYGON|MULTIPOLYGON)(\(.*\))$", s)
        if not m:
            continue
        polys = [m.group(2)[2:-2]] if m.group(1) == "POLYGON" else m.group(2)[3:-3].split(")),((")
        try:
            rings = [[tuple(float(v) for v in p.split(" ")) for p in r.split(",")] for poly in polys for r in poly.split("),(")]
        except ValueError:
            continue
        if any(len(r) < 4 or r[0] != r[-1] or any(len(p) != 2 for p in r) for r in rings):
            continue
        out.setdefault(zid, []).extend(rings)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_zone_counts_equal_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    zones = _zone_rings(data_dir)
    pts = duck_over(data_dir).sql(
        "select pickup_lon, pickup_lat from pickups where pickup_lon is not null and pickup_lat is not null").fetchall()
    for strict, job in ((False, benchmark.zone_pickup_counts), (True, benchmark.zone_pickup_counts_strict)):
        want = {}
        for x, y in pts:
            for zid, rings in zones.items():
                if _covers(rings, x, y, strict=strict):
                    want[zid] = want.get(zid, 0) + 1
        got = {r["zone_id"]: r["pickups"] for r in job(spark, data_dir).collect()}
        assert got == want


def test_zone_join_pairs_and_left_join(spark, sf001):
    pairs = benchmark.pickup_zone_join(spark, sf001)
    counts = benchmark.zone_pickup_counts(spark, sf001)
    assert pairs.count() == counts.agg(F.sum("pickups")).first()[0]
    left = points.pickup_zone_left_join(spark, sf001)
    strict = benchmark.zone_pickup_counts_strict(spark, sf001).agg(F.sum("pickups")).first()[0]
    total = inputs.pickups(spark, sf001).count()
    assert left.filter(F.col("zone_id").isNotNull()).count() == strict
    assert left.filter(F.col("zone_id").isNull()).count() <= total


def test_pairs_wkt_reads_back_exactly(spark, sf001):
    df = points.pickup_zone_pairs_wkt(spark, sf001)
    back = df.select("trip_id", F.regexp_extract("point_wkt", r"POINT \((\S+) ", 1).cast("double").alias("x"))
    src = inputs.pickups(spark, sf001).select("trip_id", F.col("pickup_lon").alias("lon")).dropDuplicates(["trip_id"])
    assert back.join(src, "trip_id").filter(F.col("x") != F.col("lon")).count() == 0


def test_sample_size_and_shuffle_bag(spark, sf001):
    n = inputs.pickups(spark, sf001).count()
    s = points.pickup_sample(spark, sf001).count()
    assert abs(s - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)
    cols = ["trip_id", "cab_id", "pickup_ts", "pickup_lon", "pickup_lat", "fare"]
    sh = points.pickup_shuffle(spark, sf001)
    src = inputs.pickups(spark, sf001).select(*cols)
    assert sh.exceptAll(src).count() == 0 and src.exceptAll(sh).count() == 0


def test_knn_set_ops_partition_the_union(spark, sf001):
    rows = points.pickup_knn_set_ops(spark, sf001).collect()
    ops = {}
    for r in rows:
        ops[r["op"]] = ops.get(r["op"], 0) + 1
    assert ops.get("and", 0) + ops.get("a_not_b", 0) == 50 and ops.get("and", 0) + ops.get("b_only", 0) == 50


def test_added_zone_and_category_counts(spark, sf001):
    d = points.zone_dropoff_counts(spark, sf001).agg(F.sum("dropoffs")).first()[0]
    trips = points._distinct_trips(spark, sf001).select("trip_id", "dropoff_lon", "dropoff_lat")
    pairs = benchmark.pickup_zone_pairs(spark, sf001, x="dropoff_lon", y="dropoff_lat", pickups=trips)
    assert d == pairs.count()
    cat = {r["category"]: r["rows"] for r in points.landmark_category_pickups(spark, sf001).collect()}
    lm = inputs.landmark_rows(spark, sf001).select("landmark_id", "category")
    per = benchmark.landmark_pickup_join(spark, sf001).join(lm, "landmark_id")
    assert sum(cat.values()) <= per.count() and set(cat) <= {r[0] for r in lm.select("category").distinct().collect()}


def test_choropleth_equals_pixel_brute_force(spark, sf0001):
    rows = maps.zone_choropleth(spark, sf0001).collect()
    got = {(r["px"], r["py"], r["zone_id"]) for r in rows}
    z = inputs.zone_rows(spark, sf0001).filter(F.col("geom").isNotNull()).select("zone_id", "geom").collect()
    counted = {r["zone_id"] for r in benchmark.zone_pickup_counts(spark, sf0001).collect()}
    want = set()
    for r in z:
        if r["zone_id"] not in counted:
            continue
        rings = [[(math.floor((p["x"] + 74.25) / 0.55 * 1000), math.floor((p["y"] - 40.5) / 0.4 * 800)) for p in ring]
                 for m in r["geom"]["parts"] for ring in m]
        xs = [p[0] for ring in rings for p in ring]
        ys = [p[1] for ring in rings for p in ring]
        for px in range(max(0, min(xs)), min(999, max(xs)) + 1):
            for py in range(max(0, min(ys)), min(799, max(ys)) + 1):
                if _covers(rings, px + 0.5, py + 0.5, strict=True):
                    want.add((px, py, r["zone_id"]))
    assert got == want


def test_map_vertices_and_custom_reader(spark, tmp_path):
    from tessera.functions import geometry as G
    from tessera.sources.custom import read_custom
    df = spark.createDataFrame([("POLYGON ((0 0, 2 0, 2 2, 0 0))",)], "wkt string").select(G.parse_wkt(F.col("wkt")).alias("g"))
    moved = df.select(G.area(G.map_vertices(F.col("g"), lambda p: F.struct((p["x"] * 2).alias("x"), p["y"].alias("y")))).alias("a"))
    assert moved.first()["a"] == pytest.approx(4.0)
    f = tmp_path / "lines.txt"
    f.write_text("1;0.5;0.5\n# made-up comment line\n2;1.5;2.5\n")

    def parse(line):
        if line.startswith("#"):
            return []
        a, b, c = line.split(";")
        return [(int(a), float(b), float(c))]

    rows = read_custom(spark, str(f), parse, "id long, x double, y double").orderBy("id").collect()
    assert [(r["id"], r["x"], r["y"]) for r in rows] == [(1, 0.5, 0.5), (2, 1.5, 2.5)]
