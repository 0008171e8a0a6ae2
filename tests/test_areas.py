"""Clips, buffers and unions against independent answers: point tests, flood fill and an area integral."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions import polygons as P
from tessera.operators import areas as AO
from tessera.operators.areas import buffered, union_summary
from tessera.operators.dissolve import dissolve_summary


def square(x: float, y: float, w: float = 1, h: float = 1) -> str:
    return f"POLYGON (({x} {y}, {x + w} {y}, {x + w} {y + h}, {x} {y + h}, {x} {y}))"


def flood(cells: set) -> list[set]:
    """Groups of cells that share sides."""
    left, out = set(cells), []
    while left:
        group, stack = set(), [left.pop()]
        while stack:
            x, y = stack.pop()
            group.add((x, y))
            for c in ((x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)):
                if c in left:
                    left.discard(c)
                    stack.append(c)
        out.append(group)
    return out


def summary(cells: set, size: int) -> tuple[int, int, int]:
    land = flood(cells)
    frame = {(x, y) for x in range(-1, size + 1) for y in range(-1, size + 1)}
    return len(cells), len(land), sum(len(flood(frame - polygon)) - 1 for polygon in land)


@pytest.fixture(scope="module")
def plans() -> dict[int, list[tuple]]:
    pick = random.Random(3)
    grids = {k: [(pick.randrange(7), pick.randrange(7), 1, 1) for _ in range(40)] for k in range(30)}
    grids[30] = [(1, 0, 1, 1), (0, 1, 1, 1), (2, 1, 1, 1), (1, 2, 1, 1)]  # four squares around an empty one
    grids[31] = [(0, 0, 7, 1), (0, 0, 1, 7), (0, 6, 7, 1), (6, 0, 1, 7), (3, 3, 1, 1), (3, 3, 1, 1)]  # a frame of overlapping bars, and an island
    return grids


def test_union_counts_equal_flood_fill(spark, plans):
    rows = [(k, 100 * k + i, square(*b)) for k, blocks in plans.items() for i, b in enumerate(blocks)]
    table = spark.createDataFrame(rows, "plan int, id long, wkt string").withColumn("geom", G.parse_wkt(F.col("wkt")))
    cells = {k: {(x + i, y + j) for x, y, w, h in blocks for i in range(w) for j in range(h)} for k, blocks in plans.items()}
    wanted = {k: summary(c, 7) for k, c in cells.items()}
    assert {r.plan: (round(r.area, 9), r.n_polygons, r.n_holes) for r in union_summary(table, "plan", "id").collect()} == wanted
    assert wanted[30] == (4, 4, 0) and wanted[31][1:] == (2, 1)
    # the edge-cancelling dissolve needs shapes that do not overlap
    single = table.dropDuplicates(["plan", "wkt"]).where("plan < 31")
    assert {r.plan: (round(r.area, 9), r.n_polygons, r.n_holes) for r in dissolve_summary(single, ["plan"]).collect()} == {
        k: v for k, v in wanted.items() if k < 31}


def test_union_edges_of_tiles_fit_together():
    pick = np.random.default_rng(5)
    shapes = []
    for x, y, turn in pick.uniform((0, 0, 0), (9, 9, 1.5), (120, 3)):
        corners = np.array([(np.cos(a), np.sin(a)) for a in turn + np.arange(5) * np.pi / 2]) + (x - 74, y + 40)
        corners[4] = corners[0]
        shapes.append(np.hstack([corners[:-1], corners[1:]]))
    side = 1.7
    tiles = [(i * side, j * side, (i + 1) * side, (j + 1) * side) for i in range(-45, -36) for j in range(22, 31)]
    near = lambda s, t: s[:, ::2].max() >= t[0] and s[:, ::2].min() <= t[2] and s[:, 1::2].max() >= t[1] and s[:, 1::2].min() <= t[3]
    edges = np.concatenate([P.union_edges([s for s in shapes if near(s, t)], t, 1e-12) for t in tiles])
    assert sorted(map(tuple, edges[:, :2])) == sorted(map(tuple, edges[:, 2:]))  # every edge has its successor, also across tiles
    low = edges - np.tile(edges[0, :2], 2)
    whole = sum(P.ring_area(r) for p in P.overlay(shapes) for r in p)
    assert (low[:, 0] * low[:, 3] - low[:, 2] * low[:, 1]).sum() / 2 == pytest.approx(whole, rel=1e-9)


def test_union_of_a_plan_over_many_tiles(spark):
    pick = random.Random(8)
    cells = {(pick.randrange(40), pick.randrange(40)) for _ in range(1500)} | {(k, 20) for k in range(40)}
    rows = [(1, i, square(*c)) for i, c in enumerate(sorted(cells))]
    table = spark.createDataFrame(rows, "plan int, id long, wkt string").withColumn("geom", G.parse_wkt(F.col("wkt")))
    found = union_summary(table, "plan", "id").first()
    assert (round(found.area, 6), found.n_polygons, found.n_holes) == summary(cells, 40)


def far(points: np.ndarray, segments: np.ndarray) -> np.ndarray:
    """Distance of points from a polygonal area, 0 inside."""
    a, d = segments[:, :2], segments[:, 2:] - segments[:, :2]
    t = np.clip(((points[:, None] - a) * d).sum(axis=2) / (d * d).sum(axis=1), 0, 1)
    distance = np.hypot(*np.moveaxis(points[:, None] - a - t[..., None] * d, 2, 0)).min(axis=1)
    y, x = points[:, 1, None], points[:, 0, None]
    rises = (segments[:, 1] > y) != (segments[:, 3] > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        inside = (rises & (x < a[:, 0] + (y - a[:, 1]) * d[:, 0] / d[:, 1])).sum(axis=1) % 2 == 1
    return np.where(inside, 0, distance)


SHAPES = {
    "inlet": "POLYGON ((0 0, 10 0, 10 10, 5.5 10, 5.5 3, 4.5 3, 4.5 10, 0 10, 0 0))",
    "closed mouth": "POLYGON ((0 0, 20 0, 20 20, 11 20, 11 16, 16 16, 16 4, 4 4, 4 16, 9.5 16, 9.5 20, 0 20, 0 0))",
    "holes": "POLYGON ((0 0, 20 0, 20 20, 0 20, 0 0), (2 2, 2 3, 3 3, 3 2, 2 2), (8 8, 16 8, 16 16, 8 16, 8 8))",
    "near parts": "MULTIPOLYGON (((0 0, 5 0, 5 5, 0 5, 0 0)), ((6 0, 9 1, 6 5, 6 0)), ((30 30, 31 30, 31 31, 30 30)))",
    "star": "POLYGON ((0 0, 5 1, 10 0, 9 5, 10 10, 5 9, 0 10, 1 5, 0 0))",
}


def test_buffers_hold_exactly_the_points_within_the_distance(spark):
    table = spark.createDataFrame(list(SHAPES.items()), "name string, wkt string").withColumn("geom", G.parse_wkt(F.col("wkt")))
    found = {r.name: r for r in table.select("name", "geom", buffered(F.col("geom"), 1.0, 0.004).alias("buffer")).collect()}
    pick = np.random.default_rng(1)
    for name, row in found.items():
        shape, buffer = P.oriented_segments(row.geom.parts), P.oriented_segments(row.buffer.parts)
        points = pick.uniform(shape.min() - 2, shape.max() + 2, (20_000, 2))
        away, held = far(points, shape), far(points, buffer) == 0
        assert held[away < 0.995].all() and not held[away > 1.005].any(), name
    assert len(found["closed mouth"].buffer.parts[0]) == 2 and len(found["near parts"].buffer.parts) == 2


def test_memory_for_buffers_does_not_grow_with_the_batch():
    turn = np.linspace(0, 2 * np.pi, 60)
    ring = [{"x": float(x), "y": float(y)} for x, y in zip(np.cos(turn), np.sin(turn), strict=True)]
    ring[-1] = ring[0]

    def peak(count: int) -> int:
        shapes = pa.array([[[ring]]] * count, AO._SHAPE.field("parts").type)
        tracemalloc.start()
        assert len(AO._buffers(shapes, 0.1, 0.0001)) == count
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most

    peak(1)
    assert peak(200) < 1.5 * peak(10)
