"""NumPy kernels for the few geometry steps that need a stack or a sort per
shape (convex hull, line simplification, rotating calipers).  They run on
executors inside vectorised UDFs or ``mapInPandas``; Spark partitions the work.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.geometry import RING


def hull_indices(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Indices of convex hull corners (monotone chain), counter-clockwise from the
    smallest (x, y); collinear points and duplicates dropped."""
    n = len(xs)
    if n == 0:
        return np.array([], dtype=int)
    order = np.lexsort((ys, xs))
    # drop duplicate positions, keeping the first in (x, y) order
    keep = np.ones(n, dtype=bool)
    sx, sy = xs[order], ys[order]
    keep[1:] = (sx[1:] != sx[:-1]) | (sy[1:] != sy[:-1])
    order = order[keep]
    if len(order) <= 2:
        return order

    def cross(o, a, b):
        return (xs[a] - xs[o]) * (ys[b] - ys[o]) - (ys[a] - ys[o]) * (xs[b] - xs[o])

    lower: list[int] = []
    for i in order:
        while len(lower) >= 2 and cross(lower[-2], lower[-1], i) <= 0:
            lower.pop()
        lower.append(i)
    upper: list[int] = []
    for i in order[::-1]:
        while len(upper) >= 2 and cross(upper[-2], upper[-1], i) <= 0:
            upper.pop()
        upper.append(i)
    hull = lower[:-1] + upper[:-1]
    return np.array(hull, dtype=int)


def polygon_area_xy(xs: np.ndarray, ys: np.ndarray) -> float:
    if len(xs) < 3:
        return 0.0
    x0, y0 = xs[0], ys[0]
    x, y = xs - x0, ys - y0
    return float(abs(np.dot(x, np.roll(y, -1)) - np.dot(np.roll(x, -1), y)) / 2)


@F.pandas_udf(RING)
def _convex_hull_ring(points: pd.Series) -> pd.Series:
    """Closed hull ring of an array of points (null for no points)."""
    out = []
    for pts in points:
        if pts is None or len(pts) == 0:
            out.append(None)
            continue
        xs = np.array([p["x"] for p in pts], dtype=float)
        ys = np.array([p["y"] for p in pts], dtype=float)
        idx = hull_indices(xs, ys)
        ring = [{"x": float(xs[i]), "y": float(ys[i])} for i in idx]
        if ring:
            ring.append(dict(ring[0]))
        out.append(ring)
    return pd.Series(out)


# Python UDFs are marked non-deterministic so the optimizer neither copies them
# into pushed-down filters nor inlines them twice: each runs once per row.
convex_hull_ring = _convex_hull_ring.asNondeterministic()


def douglas_peucker(xs: np.ndarray, ys: np.ndarray, tol: float) -> list[int]:
    """Indices kept by Douglas-Peucker: ends always; the farthest inner vertex
    (first on ties) is kept and both halves recursed when farther than ``tol``.
    Distance is perpendicular to the end-to-end segment, or to the end point when
    both ends coincide."""
    n = len(xs)
    if n <= 2:
        return list(range(n))
    keep = np.zeros(n, dtype=bool)
    keep[0] = keep[-1] = True
    stack = [(0, n - 1)]
    while stack:
        a, b = stack.pop()
        if b - a < 2:
            continue
        ix = np.arange(a + 1, b)
        dx, dy = xs[b] - xs[a], ys[b] - ys[a]
        seg = np.hypot(dx, dy)
        if seg == 0:
            d = np.hypot(xs[ix] - xs[a], ys[ix] - ys[a])
        else:
            d = np.abs(dy * (xs[ix] - xs[a]) - dx * (ys[ix] - ys[a])) / seg
        j = int(np.argmax(d))
        if d[j] > tol:
            m = int(ix[j])
            keep[m] = True
            stack.append((a, m))
            stack.append((m, b))
    return list(np.nonzero(keep)[0])


def simplify_counts(tol: float):
    """Vectorised UDF: vertex count of one line, given as x and y arrays, after Douglas-Peucker."""

    @F.pandas_udf(T.IntegerType())
    def _count(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([len(douglas_peucker(np.asarray(x, float), np.asarray(y, float), tol)) for x, y in zip(xs, ys)], dtype="int32")

    return _count.asNondeterministic()


def _seg_arrays(segs) -> np.ndarray:
    return np.array([(s["x1"], s["y1"], s["x2"], s["y2"]) for s in segs], dtype=float).reshape(-1, 4)


def _inside_strict(px: np.ndarray, py: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Even-odd test of many points against segment array ``b`` (boundary not handled)."""
    x1, y1, x2, y2 = (b[:, k][None, :] for k in range(4))
    pxx, pyy = px[:, None], py[:, None]
    straddle = (y1 > pyy) != (y2 > pyy)
    cross = (x2 - x1) * (pyy - y1) - (y2 - y1) * (pxx - x1)
    hit = straddle & (cross * (y2 - y1) > 0)
    return (hit.sum(axis=1) % 2) == 1


def _on_boundary(px, py, b, eps):
    """Points on a segment of ``b`` (within eps of it); returns (on, same_dir_index)."""
    x1, y1, x2, y2 = (b[:, k][None, :] for k in range(4))
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    t = np.clip(((px[:, None] - x1) * dx + (py[:, None] - y1) * dy) / np.where(l2 > 0, l2, 1), 0, 1)
    d = np.hypot(px[:, None] - (x1 + t * dx), py[:, None] - (y1 + t * dy))
    near = d <= eps
    return near.any(axis=1), near


def _pieces_inside(a: np.ndarray, b: np.ndarray, eps: float, keep_shared_same: bool) -> float:
    """Sum of x dy - y dx over the pieces of ``a``'s edges inside ``b``.  Pieces
    running along ``b``'s boundary count only when ``keep_shared_same`` and the
    two edges point the same way (the areas lie on the same side)."""
    total = 0.0
    bx1, by1, bx2, by2 = b[:, 0], b[:, 1], b[:, 2], b[:, 3]
    for x1, y1, x2, y2 in a:
        dx, dy = x2 - x1, y2 - y1
        ex, ey = bx2 - bx1, by2 - by1
        den = dx * ey - dy * ex
        with np.errstate(divide="ignore", invalid="ignore"):
            t = ((bx1 - x1) * ey - (by1 - y1) * ex) / den
            u = ((bx1 - x1) * dy - (by1 - y1) * dx) / den
        ok = (den != 0) & (t > 0) & (t < 1) & (u >= 0) & (u <= 1)
        ts = [0.0, 1.0] + list(t[ok])
        # collinear overlaps: split at the other segment's end points lying on this edge
        l2 = dx * dx + dy * dy
        if l2 > 0:
            for px, py in ((bx1, by1), (bx2, by2)):
                s = ((px - x1) * dx + (py - y1) * dy) / l2
                cr = np.abs((px - x1) * dy - (py - y1) * dx) / math.sqrt(l2)
                sel = (s > 0) & (s < 1) & (cr <= eps)
                ts += list(s[sel])
        ts = np.unique(np.array(ts))
        mx = x1 + dx * (ts[:-1] + ts[1:]) / 2
        my = y1 + dy * (ts[:-1] + ts[1:]) / 2
        on, near = _on_boundary(mx, my, b, eps)
        inside = _inside_strict(mx, my, b) & ~on
        if keep_shared_same and on.any():
            same = (near * ((ex * dx + ey * dy) > 0)[None, :]).any(axis=1)
            inside = inside | (on & same)
        for k in np.nonzero(inside)[0]:
            ax, ay = x1 + dx * ts[k], y1 + dy * ts[k]
            bx, by = x1 + dx * ts[k + 1], y1 + dy * ts[k + 1]
            total += ax * by - bx * ay
    return total


def intersection_area(a_segs, b_segs) -> float:
    """Area of the intersection of two polygonal areas given as oriented segment
    lists (area on the left of every edge), by integrating the boundary of the
    intersection: pieces of each boundary inside the other area."""
    a = _seg_arrays(a_segs)
    b = _seg_arrays(b_segs)
    if len(a) == 0 or len(b) == 0:
        return 0.0
    ox = min(a[:, [0, 2]].min(), b[:, [0, 2]].min())
    oy = min(a[:, [1, 3]].min(), b[:, [1, 3]].min())
    a = a - np.array([ox, oy, ox, oy])
    b = b - np.array([ox, oy, ox, oy])
    span = max(np.abs(a).max(), np.abs(b).max(), 1e-12)
    eps = span * 1e-12
    return abs(_pieces_inside(a, b, eps, True) + _pieces_inside(b, a, eps, False)) / 2


@F.pandas_udf(T.DoubleType())
def _intersection_area(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([intersection_area(x, y) if x is not None and y is not None else None for x, y in zip(a, b)])


intersection_area_udf = _intersection_area.asNondeterministic()
