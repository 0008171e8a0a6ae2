"""Spatial joins as cell equi-joins followed by an exact test.

* ``point_polygon_join``  - points covered by (or strictly inside) polygons.
* ``polygon_point_counts`` - points in every polygon, without a row per pair.
* ``box_pairs``           - shapes whose closed bounding boxes meet, each pair
  once (owner-cell rule, no ``distinct`` shuffle).
* ``point_distance_join`` - point pairs within a radius: one side is copied to
  the 3 x 3 block around its cell.
* ``knn_join``            - exact k nearest right points per left point: the
  right side's per-cell counts bound each left point's search radius, then one
  candidate join and a per-left top-k.

The polygon or small side is broadcast only after its size is checked; a
larger side makes Spark plan a shuffle join on the same cell keys, where AQE
splits hot cells.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators.cells import (
    CELL_X, CELL_Y, cell_of, choose_cell_size, explode_box_cells, owner_cell_filter, polygon_cells,
    with_point_cell,
)
from tessera.session import DEFAULT_BROADCAST_ROWS, checked_broadcast, work_dir


def point_polygon_join(points: DataFrame, polygons: DataFrame, *, x: str, y: str, segs: str = "segs",
                       mode: str = "covers", size: float | None = None, per_side: int = 8,
                       box: tuple[str, str, str, str] = ("xmin", "ymin", "xmax", "ymax")) -> DataFrame:
    """Inner join of points with the polygons that cover them.

    ``polygons`` carries a segment list ``segs`` (all rings; the even-odd rule
    excludes holes) and a bounding box.  ``mode`` is ``covers`` (boundary
    counts) or ``strict`` (interior only).  Output: point columns plus polygon
    columns, without segments and cell keys.  ``per_side`` sets the cell side
    to the median polygon box side / per_side: finer cells classify more of
    each polygon as interior (no exact test) at the price of more cell rows,
    which pays off when points far outnumber polygons.
    """
    work_dir(polygons.sparkSession)
    polygons = polygons.checkpoint(eager=True)
    if size is None:
        size = choose_cell_size(polygons, *box, per_side=per_side)
    cells = polygon_cells(polygons, segs, size, *box, materialized=True).drop(*box)
    cells = checked_broadcast(cells)
    pts = with_point_cell(points.filter(F.col(x).isNotNull() & F.col(y).isNotNull()), x, y, size)
    j = pts.join(cells, [CELL_X, CELL_Y])
    test = G.covers_point if mode == "covers" else G.contains_point_strict
    j = j.filter(F.col("_inside") | test(F.col(segs), F.col(x), F.col(y)))
    return j.drop(CELL_X, CELL_Y, "_inside", segs)


PAIRS = 200_000  # points times segments that are compared at once


def covered_counts(polygons: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> list[int]:
    """How many points lie in each polygon or on its boundary (even-odd rule).

    A polygon is an array of segments ``x1, y1, x2, y2``, ring after ring.  Only the points in a
    ring's box are compared with its segments, a bounded number of pairs at a time."""
    order = np.argsort(y, kind="stable")
    x, y = x[order], y[order]
    found = []
    for segs in polygons:
        first, last = np.searchsorted(y, segs[:, 1].min(), "left"), np.searchsorted(y, segs[:, 1].max(), "right")
        odd, touched = np.zeros(last - first, bool), np.zeros(last - first, bool)
        for ring in np.split(segs, 1 + np.flatnonzero((segs[1:, :2] != segs[:-1, 2:]).any(axis=1))):
            x1, y1, x2, y2 = ring.T
            a, b = np.searchsorted(y, y1.min(), "left"), np.searchsorted(y, y1.max(), "right")
            near = a + np.flatnonzero((x[a:b] >= x1.min()) & (x[a:b] <= x1.max()))
            step = max(1, PAIRS // len(ring))
            for k in range(0, len(near), step):
                at = near[k:k + step]
                px, py = x[at, None], y[at, None]
                cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
                crossed = ((y1 > py) != (y2 > py)) & (cross * (y2 - y1) > 0)
                on = (cross == 0) & (px >= np.minimum(x1, x2)) & (px <= np.maximum(x1, x2)) & (py >= np.minimum(y1, y2)) & (py <= np.maximum(y1, y2))
                odd[at - first] ^= crossed.sum(axis=1) % 2 == 1
                touched[at - first] |= on.any(axis=1)
        found.append(int(np.count_nonzero(odd | touched)))
    return found


def polygon_point_counts(points: DataFrame, polygons: DataFrame, keys: list[str], *, x: str, y: str, segs: str = "segs",
                         per_side: float = 0.125, per_group: int = 500_000,
                         box: tuple[str, str, str, str] = ("xmin", "ymin", "xmax", "ymax")) -> DataFrame:
    """``keys`` and ``points``: how many points every polygon covers, its boundary included; polygons without any are left out.

    Points and polygons meet per grid cell, and only counts leave it: no row is made per pair of
    point and polygon.  The points of a crowded cell are dealt over several groups of about ``per_group``."""
    work_dir(polygons.sparkSession)
    polygons = polygons.select(*keys, segs, *box, F.monotonically_increasing_id().alias("polygon")).checkpoint(eager=True)
    size = choose_cell_size(polygons, *box, per_side=per_side)
    cells = polygon_cells(polygons, segs, size, *box, materialized=True)
    flat = F.flatten(F.transform(segs, lambda s: F.array(s["x1"], s["y1"], s["x2"], s["y2"])))
    cells = cells.select("polygon", CELL_X, CELL_Y, flat.alias("flat")).checkpoint(eager=True)
    pts = with_point_cell(points.select(F.col(x).alias("x"), F.col(y).alias("y")).where(
        "x is not null and y is not null and not isnan(x) and not isnan(y)"), "x", "y", size)
    crowds = pts.groupBy(CELL_X, CELL_Y).agg(F.ceil(F.count("*") / per_group).alias("groups")).join(
        cells.select(CELL_X, CELL_Y).distinct(), [CELL_X, CELL_Y])
    crowds = checked_broadcast(crowds)
    dealt = pts.join(crowds, [CELL_X, CELL_Y]).select(CELL_X, CELL_Y, F.pmod(F.monotonically_increasing_id(), "groups").alias("nth"), "x", "y")
    copied = cells.join(crowds, [CELL_X, CELL_Y]).select(*cells.columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("nth"))

    def count(shapes: pd.DataFrame, here: pd.DataFrame) -> pd.DataFrame:
        cut = iter(covered_counts([np.reshape(f, (-1, 4)) for f in shapes["flat"] if f is not None], here["x"].to_numpy(), here["y"].to_numpy()))
        # a cell inside a polygon has no segments: all its points count
        return shapes[["polygon"]].assign(points=[len(here) if f is None else next(cut) for f in shapes["flat"]])

    group = [CELL_X, CELL_Y, "nth"]
    counts = copied.groupBy(*group).cogroup(dealt.groupBy(*group)).applyInPandas(count, "polygon long, points long")
    return polygons.select("polygon", *keys).join(counts.where("points > 0"), "polygon").groupBy(*keys).agg(F.sum("points").alias("points"))


def box_pairs(left: DataFrame, right: DataFrame, *, size: float | None = None, broadcast_right: bool = True,
              lbox: tuple[str, str, str, str] = ("l_xmin", "l_ymin", "l_xmax", "l_ymax"),
              rbox: tuple[str, str, str, str] = ("r_xmin", "r_ymin", "r_xmax", "r_ymax")) -> DataFrame:
    """Pairs of rows whose closed bounding boxes meet, each pair exactly once.

    Both sides are checkpointed first: sizing the cells and joining then read
    the prepared shapes instead of parsing them again."""
    work_dir(left.sparkSession)
    left = left.checkpoint(eager=True)
    right = right.checkpoint(eager=True)
    if size is None:
        size = max(
            choose_cell_size(left, *lbox, per_side=2),
            choose_cell_size(right, *rbox, per_side=2),
        )
    lc = explode_box_cells(left, size, *lbox)
    rc = explode_box_cells(right, size, *rbox)
    if broadcast_right:
        rc = checked_broadcast(rc)
    j = lc.join(rc, [CELL_X, CELL_Y])
    lx0, ly0, lx1, ly1 = (F.col(c) for c in lbox)
    rx0, ry0, rx1, ry1 = (F.col(c) for c in rbox)
    meets = (lx0 <= rx1) & (rx0 <= lx1) & (ly0 <= ry1) & (ry0 <= ly1)
    return j.filter(meets & owner_cell_filter(lx0, ly0, rx0, ry0, size)).drop(CELL_X, CELL_Y)


def point_distance_join(small: DataFrame, large: DataFrame, radius: float, *, sx: str, sy: str, lx: str,
                        ly: str, inclusive: bool = True, distance_col: str = "distance") -> DataFrame:
    """All (small, large) point pairs with planar distance <= radius (< when not inclusive).

    Cells have side ``radius``; one side is copied to the 3 x 3 block of cells around its own.
    That is the small side, unless only without copies it is small enough to be broadcast:
    then the large side looks into the block, and neither side is shuffled.
    """
    work_dir(small.sparkSession)
    size = float(radius) if radius > 0 else 1e-9

    def copied(df: DataFrame, x: str, y: str) -> DataFrame:
        return (
            df.withColumn(CELL_X, F.explode(F.sequence(cell_of(F.col(x), size) - 1, cell_of(F.col(x), size) + 1)))
            .withColumn(CELL_Y, F.explode(F.sequence(cell_of(F.col(y), size) - 1, cell_of(F.col(y), size) + 1)))
        )

    s = small.filter(F.col(sx).isNotNull() & F.col(sy).isNotNull()).checkpoint(eager=True)
    big = large.filter(F.col(lx).isNotNull() & F.col(ly).isNotNull())
    n = s.count()
    if n <= DEFAULT_BROADCAST_ROWS < 9 * n:
        s, big = with_point_cell(s, sx, sy, size), copied(big, lx, ly)
    else:
        s, big = copied(s, sx, sy), with_point_cell(big, lx, ly, size)
    if n <= DEFAULT_BROADCAST_ROWS:
        s = F.broadcast(s)
    d = F.hypot(F.col(lx) - F.col(sx), F.col(ly) - F.col(sy))
    j = big.join(s, [CELL_X, CELL_Y]).withColumn(distance_col, d)
    keep = F.col(distance_col) <= radius if inclusive else F.col(distance_col) < radius
    return j.filter(keep).drop(CELL_X, CELL_Y)


def knn_join(left: DataFrame, right: DataFrame, k: int, *, left_key: str, lx: str, ly: str, right_key: str,
             rx: str, ry: str, size: float | None = None, rank_col: str = "rank",
             distance_col: str = "distance") -> DataFrame:
    """Exact k nearest right points for every left point (ties by ``right_key``).

    1. Right points are counted per fine grid cell (a map-side combined
       aggregate), and the counts are rolled up to cells 2, 4, 8, ... times
       wider: a small table with one row per non-empty cell and level.
    2. Every left point is joined with the 3 x 3 block of cells around its own
       at every level; its level is the first whose block holds at least k
       right points.  The block's farthest corner bounds the k-th distance.
    3. The bound is tightened with the cells three levels finer inside that
       block (at most 24 x 24): sorted by farthest corner, the first cells
       holding k points bound the k-th distance.  Left points are copied to
       the fine cells their bounding circle meets, joined with the right points
       of those cells, and every left point keeps its k nearest.
    """
    work_dir(left.sparkSession)
    L = left.filter(F.col(lx).isNotNull() & F.col(ly).isNotNull())
    # The right side is read by several steps: its three needed columns are
    # written once to the work folder instead of being recomputed each time.
    R = right.filter(F.col(rx).isNotNull() & F.col(ry).isNotNull()).select(right_key, rx, ry).checkpoint()
    if size is None:
        size = _knn_cell_size(R, rx, ry, k)
    rc0 = with_point_cell(R.select(rx, ry), rx, ry, size).groupBy(CELL_X, CELL_Y).agg(F.count(F.lit(1)).alias("_n"))
    rc0 = rc0.checkpoint()
    Lc = L.select(left_key, lx, ly).withColumn("_lcx", cell_of(F.col(lx), size)).withColumn(
        "_lcy", cell_of(F.col(ly), size)).checkpoint()
    rs = rc0.agg(F.sum("_n"), F.min(CELL_X), F.max(CELL_X), F.min(CELL_Y), F.max(CELL_Y)).first()
    ls = Lc.agg(F.min("_lcx"), F.max("_lcx"), F.min("_lcy"), F.max("_lcy")).first()
    total = rs[0] or 0
    out_schema = (f"{left_key} {left.schema[left_key].dataType.simpleString()}, {rank_col} int, "
                  f"{right_key} {right.schema[right_key].dataType.simpleString()}, {distance_col} double")
    if total == 0 or ls[0] is None:
        return left.sparkSession.createDataFrame([], out_schema)
    need = min(k, total)
    span = max(max(rs[2], ls[1]) - min(rs[1], ls[0]), max(rs[4], ls[3]) - min(rs[3], ls[2]), 1)
    top = max(1, math.ceil(math.log2(span + 1)) + 1)
    levels = F.sequence(F.lit(0), F.lit(top))
    rc_all = rc0.withColumn("_m", F.explode(levels)).groupBy(
        "_m", F.expr(f"shiftright({CELL_X}, _m)").alias(CELL_X), F.expr(f"shiftright({CELL_Y}, _m)").alias(CELL_Y)).agg(
        F.sum("_n").alias("_n"))
    rc_all = checked_broadcast(rc_all)
    blk = Lc.select(left_key, "_lcx", "_lcy", F.explode(levels).alias("_m"))
    blk = blk.withColumn(CELL_X, F.explode(F.sequence(F.expr("shiftright(_lcx, _m)") - 1,
                                                      F.expr("shiftright(_lcx, _m)") + 1)))
    blk = blk.withColumn(CELL_Y, F.explode(F.sequence(F.expr("shiftright(_lcy, _m)") - 1,
                                                      F.expr("shiftright(_lcy, _m)") + 1)))
    got = blk.join(rc_all, ["_m", CELL_X, CELL_Y]).groupBy(left_key, "_m").agg(F.sum("_n").alias("_got"))
    lvl = got.filter(F.col("_got") >= need).groupBy(left_key).agg(F.min("_m").alias("_m"))
    resolved = Lc.join(lvl, left_key).checkpoint()
    used = sorted(r[0] for r in resolved.select("_m").distinct().collect())
    parts = []
    for m in used:
        # Tighten the bound: the cells three levels finer inside the level-m block,
        # sorted by their farthest corner from the left point; the first of them
        # that together hold k right points bound the k-th distance.
        r = max(0, m - 3)
        side = float(size) * (2 ** r)
        S = F.lit(side)
        f = 2 ** (m - r)
        done = resolved.filter(F.col("_m") == m)
        ccx, ccy = F.shiftright("_lcx", m), F.shiftright("_lcy", m)
        sub = (
            done.withColumn(CELL_X, F.explode(F.sequence((ccx - 1) * f, (ccx + 2) * f - 1)))
            .withColumn(CELL_Y, F.explode(F.sequence((ccy - 1) * f, (ccy + 2) * f - 1)))
            .withColumn("_m", F.lit(r))
            .join(rc_all, ["_m", CELL_X, CELL_Y])
        )
        far = F.hypot(F.greatest(F.col(lx) - F.col(CELL_X) * S, (F.col(CELL_X) + 1) * S - F.col(lx)),
                      F.greatest(F.col(ly) - F.col(CELL_Y) * S, (F.col(CELL_Y) + 1) * S - F.col(ly)))
        wf = Window.partitionBy(left_key).orderBy("_far").rowsBetween(Window.unboundedPreceding, 0)
        sub = sub.withColumn("_far", far).withColumn("_acc", F.sum("_n").over(wf))
        bounds = sub.filter(F.col("_acc") >= need).groupBy(left_key).agg(F.min("_far").alias("_bound"))
        cand = (
            done.join(bounds, left_key)
            .withColumn(CELL_X, F.explode(F.sequence(cell_of(F.col(lx) - F.col("_bound"), side),
                                                     cell_of(F.col(lx) + F.col("_bound"), side))))
            .withColumn(CELL_Y, F.explode(F.sequence(cell_of(F.col(ly) - F.col("_bound"), side),
                                                     cell_of(F.col(ly) + F.col("_bound"), side))))
            .select(left_key, lx, ly, "_bound", CELL_X, CELL_Y)
        )
        cand = checked_broadcast(cand)
        Rc = with_point_cell(R.select(right_key, rx, ry), rx, ry, side)
        parts.append(
            Rc.join(cand, [CELL_X, CELL_Y])
            .withColumn(distance_col, F.hypot(F.col(rx) - F.col(lx), F.col(ry) - F.col(ly)))
            .filter(F.col(distance_col) <= F.col("_bound"))
            .select(left_key, right_key, distance_col)
        )
    pairs = parts[0]
    for p_ in parts[1:]:
        pairs = pairs.unionByName(p_)
    w = Window.partitionBy(left_key).orderBy(F.col(distance_col), F.col(right_key))
    return (
        pairs.withColumn(rank_col, F.row_number().over(w))
        .filter(F.col(rank_col) <= k)
        .select(left_key, F.col(rank_col).cast("int").alias(rank_col), right_key, distance_col)
    )


def _knn_cell_size(R: DataFrame, rx: str, ry: str, k: int) -> float:
    """Cell side giving about 4k right points per cell where the points are.

    The area comes from the 5%-95% quantile box of the coordinates, so a few
    far outliers (which the coarser levels handle) cannot blow the cells up
    to the size of the whole extent."""
    row = R.agg(F.percentile_approx(rx, [0.05, 0.95], 1000).alias("qx"),
                F.percentile_approx(ry, [0.05, 0.95], 1000).alias("qy"), F.count(F.lit(1)).alias("n")).first()
    if row is None or not row["n"]:
        return 1.0
    w = max(row["qx"][1] - row["qx"][0], 1e-9)
    h = max(row["qy"][1] - row["qy"][0], 1e-9)
    cells = max(0.9 * row["n"] / (4.0 * k), 1.0)
    return max(math.sqrt(w * h / cells), 1e-7)


def polygon_cell_lists(polygons: DataFrame, *, key: str, segs: str = "segs", size: float | None = None,
                       box: tuple[str, str, str, str] = ("xmin", "ymin", "xmax", "ymax"),
                       boundary_only: bool = False) -> tuple[DataFrame, float]:
    """Per grid cell, the list of polygons meeting it: ``(_cx, _cy, cands)`` with
    ``cands`` = array of ``{key, inside, segs}``.  A point then probes exactly one
    row, which makes left joins (one null row per unmatched point) and
    per-point de-duplication free of any row identifier or shuffle."""
    work_dir(polygons.sparkSession)
    polygons = polygons.checkpoint(eager=True)
    if size is None:
        size = choose_cell_size(polygons, *box)
    cells = polygon_cells(polygons, segs, size, *box, materialized=True)
    if boundary_only:
        cells = cells.filter(~F.col("_inside"))
    lists = cells.groupBy(CELL_X, CELL_Y).agg(
        F.collect_list(F.struct(F.col(key).alias("key"), F.col("_inside").alias("inside"),
                                F.col(segs).alias("segs"))).alias("cands")
    )
    return lists, size


def point_polygon_probe(points: DataFrame, polygons: DataFrame, *, x: str, y: str, key: str,
                        segs: str = "segs", mode: str = "covers", how: str = "inner", out: str = "match",
                        size: float | None = None) -> DataFrame:
    """Each point with the keys of the polygons it matches, one output row per
    (point, distinct key); with ``how='left'`` a point with no match (or no
    coordinates) gives exactly one row with a null match.

    ``mode``: ``covers`` (boundary counts), ``strict`` (interior only) or
    ``boundary`` (exactly on a ring)."""
    lists, size = polygon_cell_lists(polygons, key=key, segs=segs, size=size, boundary_only=(mode == "boundary"))
    lists = checked_broadcast(lists)
    px, py = F.col(x), F.col(y)
    pts = points.withColumn(CELL_X, cell_of(px, size)).withColumn(CELL_Y, cell_of(py, size))
    j = pts.join(lists, [CELL_X, CELL_Y], "left" if how == "left" else "inner")

    def test(c):
        if mode == "covers":
            return c["inside"] | G.covers_point(c["segs"], px, py)
        if mode == "strict":
            return c["inside"] | G.contains_point_strict(c["segs"], px, py)
        return G.on_boundary(c["segs"], px, py)
    hits = F.array_distinct(F.transform(F.filter(F.col("cands"), test), lambda c: c["key"]))
    j = j.withColumn("_hits", hits).drop("cands", CELL_X, CELL_Y)
    if how == "left":
        return j.withColumn(out, F.explode_outer("_hits")).drop("_hits")
    return j.withColumn(out, F.explode("_hits")).drop("_hits")


# Offsets of the shifted curves, as fractions of the data extent.
CURVE_SHIFTS = ((0.0, 0.0), (0.37, 0.29), (0.71, 0.53))


def approx_knn_join(left: DataFrame, right: DataFrame, k: int, *, left_key: str, lx: str, ly: str, right_key: str,
                    rx: str, ry: str, shifts=CURVE_SHIFTS, order: int = 20, partitions: int | None = None,
                    reach: int | None = None, rank_col: str = "rank", distance_col: str = "distance") -> DataFrame:
    """Approximate k nearest right points per left point from Z-order neighbours.

    For each shifted curve the union of both sides is range-partitioned on the
    Morton key (balanced even for skewed data), sorted within partitions, and
    every left point takes the ``reach`` (default 2k) right points just before
    and after it.
    Candidates from all curves are ranked by true distance; each returned
    pair carries its exact distance and a right key appears once per left key."""
    from tessera.functions.curves import morton

    L = left.filter(F.col(lx).isNotNull() & F.col(ly).isNotNull()).select(
        F.col(left_key).cast("long").alias("lid"), F.col(lx).alias("x"), F.col(ly).alias("y"))
    R = right.filter(F.col(rx).isNotNull() & F.col(ry).isNotNull()).select(
        F.col(right_key).cast("long").alias("rid"), F.col(rx).alias("x"), F.col(ry).alias("y"))
    ext = R.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    lext = L.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    if ext[0] is None or lext[0] is None:
        return left.sparkSession.createDataFrame([], f"{left_key} long, {rank_col} int, {right_key} long, {distance_col} double")
    x0, y0 = min(ext[0], lext[0]), min(ext[1], lext[1])
    span = max(max(ext[2], lext[2]) - x0, max(ext[3], lext[3]) - y0, 1e-12)
    n = 2 ** order
    cell = 2 * span / n
    parts = partitions or max(left.sparkSession.sparkContext.defaultParallelism * 2, 2)
    reach = reach or 2 * k

    def key(sx, sy):
        i = F.least(F.floor((F.col("x") - x0 + sx * span) / cell), F.lit(n - 1)).cast("long")
        j = F.least(F.floor((F.col("y") - y0 + sy * span) / cell), F.lit(n - 1)).cast("long")
        return morton(i, j)

    def neighbours(it):
        import numpy as np
        import pandas as pd
        frames = [f for f in it if len(f)]
        if not frames:
            return
        pdf = pd.concat(frames, ignore_index=True)
        r = pdf[pdf["side"] == 1]
        lft = pdf[pdf["side"] == 0]
        if r.empty or lft.empty:
            return
        rz = r["z"].to_numpy()
        pos = np.searchsorted(rz, lft["z"].to_numpy())
        out_l, out_r, out_d = [], [], []
        rx_, ry_, rid = r["x"].to_numpy(), r["y"].to_numpy(), r["id"].to_numpy()
        for lid, x, y, p in zip(lft["id"], lft["x"], lft["y"], pos):
            lo, hi = max(0, p - reach), min(len(rz), p + reach)
            d = np.hypot(rx_[lo:hi] - x, ry_[lo:hi] - y)
            out_l += [lid] * (hi - lo)
            out_r += list(rid[lo:hi])
            out_d += list(d)
        yield pd.DataFrame({"lid": out_l, "rid": out_r, "d": out_d})

    cands = None
    for sx, sy in shifts:
        both = L.select(F.lit(0).alias("side"), F.col("lid").alias("id"), "x", "y").unionByName(
            R.select(F.lit(1).alias("side"), F.col("rid").alias("id"), "x", "y")).withColumn("z", key(sx, sy))
        c = both.repartitionByRange(parts, "z").sortWithinPartitions("z", "side").mapInPandas(
            neighbours, "lid long, rid long, d double")
        cands = c if cands is None else cands.unionByName(c)
    best = cands.groupBy("lid", "rid").agg(F.min("d").alias("d"))
    w = Window.partitionBy("lid").orderBy(F.col("d"), F.col("rid"))
    return best.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k).select(
        F.col("lid").alias(left_key), F.col(rank_col).cast("int").alias(rank_col), F.col("rid").alias(right_key),
        F.col("d").alias(distance_col))
