"""Overlay of polygonal areas: union, intersection and buffers as shapes with their rings.

All boundary segments are cut where they meet. For each piece, winding numbers tell how
often every operand covers its two sides; a piece stays if exactly one side belongs to the
result. The pieces are then traced with the result on their left. Kernels work on one
pair or one small set of shapes at a time; Spark decides which shapes meet.
"""

from __future__ import annotations

import math

import numpy as np

SNAP = 1e-12  # relative to the extent: points closer than this are one
BLOCK = 1 << 20  # pairs of segments compared at a time


def oriented_segments(parts: list) -> np.ndarray:
    """Segments (x1, y1, x2, y2) of a geometry's ``parts``, shells counter-clockwise and holes clockwise."""
    out = []
    for member in parts:
        for number, ring in enumerate(member):
            xy = np.array([(p["x"], p["y"]) for p in ring], float)
            low = xy - xy[0]
            twice = (low[:-1, 0] * low[1:, 1] - low[1:, 0] * low[:-1, 1]).sum()
            if (twice < 0) == (number == 0):
                xy = xy[::-1]
            out.append(np.hstack([xy[:-1], xy[1:]]))
    return np.concatenate(out) if out else np.zeros((0, 4))


def _cut(segments: np.ndarray, owner: np.ndarray, near: float, lines: tuple = ()) -> tuple[np.ndarray, np.ndarray]:
    """The segments in pieces that meet only at their ends, and the operand of each piece.

    They are also cut at ``lines``: pairs of an axis (0 for x) and a position on it.
    """
    n = len(segments)
    a, d = segments[:, :2], segments[:, 2:] - segments[:, :2]
    low, high = np.minimum(a, segments[:, 2:]) - near, np.maximum(a, segments[:, 2:]) + near
    size = np.hypot(d[:, 0], d[:, 1])
    ends = np.unique(np.concatenate([a, segments[:, 2:]]), axis=0)
    where, points = [np.arange(n), np.arange(n)], [a, segments[:, 2:]]
    for axis, line in lines:
        k = np.flatnonzero((low[:, axis] + near < line) & (line < high[:, axis] - near))
        up = segments[k, axis] < segments[k, 2 + axis]  # from the lower end, so that both directions give the same point
        first, last = np.where(up[:, None], segments[k, :2], segments[k, 2:]), np.where(up[:, None], segments[k, 2:], segments[k, :2])
        cross = first + ((line - first[:, axis]) / (last[:, axis] - first[:, axis]))[:, None] * (last - first)
        cross[:, axis] = line
        where.append(k)
        points.append(cross)
    step = max(1, BLOCK // max(n, 1))
    for at in range(0, n, step):
        i = slice(at, at + step)
        # ends of others that lie on a segment
        k, e = np.nonzero(((ends[None] >= low[i, None]) & (ends[None] <= high[i, None])).all(axis=2))
        k += at
        rel = ends[e] - a[k]
        on = np.abs(rel[:, 0] * d[k, 1] - rel[:, 1] * d[k, 0]) <= near * size[k]
        where.append(k[on])
        points.append(ends[e][on])
        # proper crossings
        k, m = np.nonzero(((low[i, None] <= high[None]) & (low[None] <= high[i, None])).all(axis=2))
        k += at
        k, m = k[k < m], m[k < m]
        turn = d[k, 0] * d[m, 1] - d[k, 1] * d[m, 0]
        rel = a[m] - a[k]
        with np.errstate(divide="ignore", invalid="ignore"):
            t = (rel[:, 0] * d[m, 1] - rel[:, 1] * d[m, 0]) / turn
            u = (rel[:, 0] * d[k, 1] - rel[:, 1] * d[k, 0]) / turn
            inner = (turn != 0) & (t * size[k] > near) & ((1 - t) * size[k] > near) & (u * size[m] > near) & ((1 - u) * size[m] > near)
        cross = a[k[inner]] + t[inner, None] * d[k[inner]]
        where += [k[inner], m[inner]]
        points += [cross, cross]
    where, points = np.concatenate(where), np.concatenate(points)
    points = _snapped(points, near)
    along = ((points - a[where]) * d[where]).sum(axis=1)
    order = np.lexsort((along, where))
    where, points = where[order], points[order]
    real = (where[1:] == where[:-1]) & (points[1:] != points[:-1]).any(axis=1)
    return np.hstack([points[:-1], points[1:]])[real], owner[where[:-1][real]]


def _snapped(points: np.ndarray, near: float) -> np.ndarray:
    """Points within ``near`` of each other on both axes, made equal."""
    out = points.copy()
    for axis in (0, 1):
        order = np.argsort(points[:, axis], kind="stable")
        values = points[order, axis]
        first = np.concatenate([[True], np.diff(values) > near])
        out[order, axis] = values[np.flatnonzero(first)][np.cumsum(first) - 1]
    return out


def _covers(pieces: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pieces, and per operand how often it covers their left and right sides.

    ``weights`` has a row per piece and a column per operand. A ray leaves the middle of a piece along the axis
    that the piece follows least; pieces that lie on each other only part its two sides.
    """
    flip = (pieces[:, 0] > pieces[:, 2]) | (pieces[:, 0] == pieces[:, 2]) & (pieces[:, 1] > pieces[:, 3])
    sign = np.where(flip, -1, 1)
    same = np.where(flip[:, None], pieces[:, [2, 3, 0, 1]], pieces)
    single, index = np.unique(same, axis=0, return_inverse=True)
    net = np.zeros((len(single), weights.shape[1]), np.int64)
    np.add.at(net, index.reshape(-1), weights * sign[:, None])  # copies in the given direction less those against it
    middle = (single[:, :2] + single[:, 2:]) / 2
    steep = np.abs(single[:, 3] - single[:, 1]) >= np.abs(single[:, 2] - single[:, 0])
    beyond = np.zeros_like(net)
    for rows, u, v in ((np.flatnonzero(steep), 0, 1), (np.flatnonzero(~steep), 1, 0)):
        x1, y1, x2, y2 = single[:, u], single[:, v], single[:, 2 + u], single[:, 2 + v]
        for at in range(0, len(rows), max(1, BLOCK // max(len(single), 1))):
            row = rows[at:at + max(1, BLOCK // max(len(single), 1))]
            px, py = middle[row, u][:, None], middle[row, v][:, None]
            up = (y1 <= py) & (y2 > py)
            down = (y2 <= py) & (y1 > py)
            side = (x2 - x1) * (py - y1) - (px - x1) * (y2 - y1)  # positive: the point is left of the piece
            hit = (up & (side > 0)).astype(np.int64) - (down & (side < 0))
            hit[np.arange(len(row)), row] = 0
            beyond[row] += hit @ net * (1 if u == 0 else -1)
    rising = np.where(steep, single[:, 3] > single[:, 1], True)  # distinct pieces run towards larger x
    # The side that the ray leaves from has ``beyond``; crossing the piece adds or takes its net copies.
    left = np.where((steep & rising)[:, None], beyond + net, beyond)
    right = np.where((steep & rising)[:, None], beyond, beyond - net)
    return single, left, right


def simple_rings(edges: np.ndarray) -> list[list[np.ndarray]]:
    """Closed rings of edges that have the area on their left. Rings that hang together at a point and bound
    the same inside are given together."""
    starts: dict[tuple, list[int]] = {}
    for k, (x, y) in enumerate(edges[:, :2].tolist()):
        starts.setdefault((x, y), []).append(k)
    angle = np.arctan2(edges[:, 3] - edges[:, 1], edges[:, 2] - edges[:, 0]).tolist()
    ends = list(map(tuple, edges[:, 2:].tolist()))
    unused, out = set(range(len(edges))), []
    for first in range(len(edges)):
        if first not in unused:
            continue
        path, at, k = [], {}, first
        found = []
        while k in unused:
            unused.discard(k)
            begin = tuple(edges[k, :2].tolist())
            at.setdefault(begin, len(path))
            path.append(begin)
            point = ends[k]
            if point in at:  # a loop is complete
                loop = path[at[point]:]
                found.append(np.array([*loop, point]))
                for p in loop:
                    at.pop(p, None)
                del path[len(path) - len(loop):]
            back = angle[k] + math.pi
            going = [c for c in starts.get(point, ()) if c in unused]
            if not going:
                break
            k = min(going, key=lambda c: (back - angle[c]) % (2 * math.pi) or 2 * math.pi)  # first clockwise: stays with this inside
        out.append(found)
    return out


def ring_area(ring: np.ndarray) -> float:
    """Signed area, counter-clockwise positive."""
    low = ring - ring[0]
    return float((low[:-1, 0] * low[1:, 1] - low[1:, 0] * low[:-1, 1]).sum() / 2)


def _inside(point: np.ndarray, ring: np.ndarray) -> bool:
    (x, y), a, b = point, ring[:-1], ring[1:]
    rises = (a[:, 1] > y) != (b[:, 1] > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        return bool((rises & (x < a[:, 0] + (y - a[:, 1]) * (b[:, 0] - a[:, 0]) / (b[:, 1] - a[:, 1]))).sum() % 2)


def overlay(operands: list[np.ndarray], least: int = 1) -> list[list[np.ndarray]]:
    """Polygons (shell, then holes) of all land that at least ``least`` of the operands cover.

    An operand is an array of segments with its area on their left; where its own rings overlap, it covers the land once. With
    ``least`` 1 this is the union, with the number of operands their intersection. Polygons that meet only at points are
    separate, and so are holes.
    """
    segments = np.concatenate([*operands, np.zeros((0, 4))])
    if not len(segments):
        return []
    owner = np.repeat(np.arange(len(operands)), [len(o) for o in operands])
    origin = segments.reshape(-1, 2).min(axis=0)
    moved = segments - np.tile(origin, 2)
    near = max(float(moved.max()), 1e-300) * SNAP
    pieces, of = _cut(moved, owner, near)
    single, left, right = _covers(pieces, (of[:, None] == np.arange(len(operands))).astype(np.int64))
    inside, other = (left > 0).sum(axis=1) >= least, (right > 0).sum(axis=1) >= least
    edges = np.concatenate([single[inside & ~other], single[other & ~inside][:, [2, 3, 0, 1]]])
    polygons, holes = [], []
    for together in simple_rings(edges):
        together = [r for r in together if abs(ring_area(r)) > near * np.abs(np.diff(r, axis=0)).sum()]  # thinner ones are a shared line
        shells = [r for r in together if ring_area(r) > 0]
        gaps = [r for r in together if ring_area(r) < 0]
        polygons += [[shell] for shell in shells]
        if len(shells) == 1:
            polygons[-1] += gaps
        else:
            holes += gaps
    shells = sorted(polygons, key=lambda p: ring_area(p[0]))
    for hole in holes:
        middle = (hole[0] + hole[1]) / 2
        around = next((p for p in shells if ring_area(p[0]) > -ring_area(hole) and _inside(middle, p[0])), None)
        if around is not None:
            around.append(hole)
    return [[ring + origin for ring in p] for p in polygons]


def union_edges(operands: list[np.ndarray], box: tuple[float, float, float, float], near: float) -> np.ndarray:
    """Boundary of the operands' union inside ``box`` (x and y from, x and y to), as edges with the land on their left.

    Edges end at the borders of the box. Each belongs to the box that holds its middle, so the boxes of a grid
    together give every edge once. Points closer than ``near`` are one.
    """
    segments = np.concatenate([*operands, np.zeros((0, 4))])
    if not len(segments):
        return segments
    owner = np.repeat(np.arange(len(operands)), [len(o) for o in operands])
    pieces, of = _cut(segments, owner, near, ((0, box[0]), (1, box[1]), (0, box[2]), (1, box[3])))
    single, left, right = _covers(pieces, (of[:, None] == np.arange(len(operands))).astype(np.int64))
    inside, other = (left > 0).any(axis=1), (right > 0).any(axis=1)
    edges = np.concatenate([single[inside & ~other], single[other & ~inside][:, [2, 3, 0, 1]]])
    middle = (edges[:, :2] + edges[:, 2:]) / 2
    return edges[((middle >= box[:2]) & (middle < box[2:])).all(axis=1)]


def buffer_outline(segments_by_ring: list[np.ndarray], distance: float, error: float) -> np.ndarray:
    """Segments that run ``distance`` to the right of closed rings, with arcs around corners; their positive winding is the buffer.

    Arcs are drawn as straight lines between points just outside the circle, so they stray from it by at most ``error`` to either side.
    """
    radius = distance + error / 2
    turn = 2 * math.acos((distance - error / 2) / radius)
    out = []
    for ring in segments_by_ring:
        a, d = ring[:, :2], ring[:, 2:] - ring[:, :2]
        away = np.stack([d[:, 1], -d[:, 0]], axis=1) / np.hypot(d[:, 0], d[:, 1])[:, None] * distance
        path = []
        for k in range(len(ring)):
            path += [a[k] + away[k], ring[k, 2:] + away[k]]
            after = (k + 1) % len(ring)
            corner = d[k, 0] * d[after, 1] - d[k, 1] * d[after, 0]
            begin = math.atan2(away[k, 1], away[k, 0])
            angle = (math.atan2(away[after, 1], away[after, 0]) - begin) % (2 * math.pi)
            if corner < 0:
                path.append(ring[k, 2:])  # an inward corner: the lines cross, and what lies behind has no positive winding
            elif angle > 0:
                steps = np.arange(0.5, max(1, math.ceil(angle / turn))) / max(1, math.ceil(angle / turn)) * angle + begin
                path += list(ring[k, 2:] + radius * np.stack([np.cos(steps), np.sin(steps)], axis=1))
        path = np.array([*path, path[0]])
        out.append(np.hstack([path[:-1], path[1:]])[(path[1:] != path[:-1]).any(axis=1)])
    return np.concatenate(out)


def _touch(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which closed segments of ``a`` (rows) and ``b`` (columns) share a point; a point is a segment without length."""
    a, b = a[:, None], b[None]
    side = lambda s, x, y: np.sign((s[..., 2] - s[..., 0]) * (y - s[..., 1]) - (s[..., 3] - s[..., 1]) * (x - s[..., 0]))
    boxes = np.ones(np.broadcast_shapes(a.shape, b.shape)[:2], bool)
    for k in (0, 1):
        boxes &= (np.minimum(a[..., k], a[..., k + 2]) <= np.maximum(b[..., k], b[..., k + 2])) & (np.minimum(b[..., k], b[..., k + 2]) <= np.maximum(a[..., k], a[..., k + 2]))
    return boxes & (side(a, b[..., 0], b[..., 1]) * side(a, b[..., 2], b[..., 3]) <= 0) & (side(b, a[..., 0], a[..., 1]) * side(b, a[..., 2], a[..., 3]) <= 0)


def segments_of(geom: dict) -> np.ndarray:
    """Segments of any geometry, oriented for areas; a point gives one without length."""
    if geom["kind"].endswith("POLYGON"):
        return oriented_segments(geom["parts"])
    lines = [np.array([(p["x"], p["y"]) for p in line], float) for member in geom["parts"] for line in member]
    return np.concatenate([np.hstack([xy[:-1], xy[1:]] if len(xy) > 1 else [xy, xy]) for xy in lines]) if lines else np.zeros((0, 4))


def _in_area(points: np.ndarray, area: np.ndarray) -> np.ndarray:
    x, y = points[:, 0, None], points[:, 1, None]
    rises = (area[:, 1] > y) != (area[:, 3] > y)
    with np.errstate(divide="ignore", invalid="ignore"):
        return (rises & (x < area[:, 0] + (y - area[:, 1]) * (area[:, 2] - area[:, 0]) / (area[:, 3] - area[:, 1]))).sum(axis=1) % 2 == 1


def intersects(a: dict, b: dict) -> bool:
    """Two geometries share at least one point."""
    s, t = segments_of(a), segments_of(b)
    inside = lambda x, y, geom: geom["kind"].endswith("POLYGON") and bool(_in_area(x[:, :2], y).any())
    return len(s) > 0 and len(t) > 0 and (bool(_touch(s, t).any()) or inside(s, t, b) or inside(t, s, a))


def covers(area: dict, other: dict) -> bool:
    """Every point of ``other`` lies in the polygonal ``area`` or on its boundary."""
    outer, inner = segments_of(area), segments_of(other)
    if not len(inner) or not len(outer):
        return False
    origin = np.tile(outer.reshape(-1, 2).min(axis=0), 2)
    outer, inner = outer - origin, inner - origin
    near = max(float(np.abs(np.concatenate([outer, inner])).max()), 1e-300) * SNAP
    low, high = inner.reshape(-1, 2).min(axis=0) - near, inner.reshape(-1, 2).max(axis=0) + near
    beside = outer[((np.minimum(outer[:, :2], outer[:, 2:]) <= high) & (np.maximum(outer[:, :2], outer[:, 2:]) >= low)).all(axis=1)]
    if not len(beside):  # no boundary near: all of it lies on one side
        return bool(_in_area(inner[:1, :2], outer)[0])
    if other["kind"].endswith("POLYGON"):
        size = lambda polygons: sum(ring_area(r) for p in polygons for r in p)
        return size(overlay([inner])) - size(overlay([inner, outer], 2)) <= near * np.hypot(*(inner[:, 2:] - inner[:, :2]).T).sum()
    points = inner[(inner[:, :2] == inner[:, 2:]).all(axis=1), :2]
    pieces, of = _cut(np.concatenate([beside, inner]), np.repeat([0, 1], [len(beside), len(inner)]), near)
    tested = np.concatenate([points, (pieces[of == 1, :2] + pieces[of == 1, 2:]) / 2])
    d = beside[:, 2:] - beside[:, :2]
    t = np.clip(((tested[:, None] - beside[:, :2]) * d).sum(axis=2) / np.maximum((d * d).sum(axis=1), 1e-300), 0, 1)
    edge = np.hypot(*np.moveaxis(tested[:, None] - beside[:, :2] - t[..., None] * d, 2, 0)).min(axis=1) <= near
    return bool((edge | _in_area(tested, outer)).all())


def rings_simple(geom: dict) -> bool:
    """No ring or line crosses or touches itself but at neighbouring segments."""
    for member in geom["parts"]:
        for ring in member:
            s = segments_of({"kind": "LINESTRING", "parts": [[ring]]})
            first, second = np.nonzero(np.triu(_touch(s, s), 2))
            if ((first > 0) | (second < len(s) - 1)).any():
                return False
    return True
