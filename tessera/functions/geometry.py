"""Geometry as plain Spark columns.

A geometry is ``struct<kind: string, parts: array<array<array<struct<x, y>>>>>``:
``parts`` holds members (polygons, line strings or points), each member a list
of rings (a polygon's shell first, then its holes; a line string or point has a
single "ring"), each ring a list of ``{x, y}`` vertices.  All functions here
build Catalyst expressions (arithmetic and higher-order functions), so they run
inside the JVM with no Python on the row path.

Distances and areas are planar, in the units of the coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
RING = T.ArrayType(POINT)
MEMBER = T.ArrayType(RING)
PARTS = T.ArrayType(MEMBER)
GEOMETRY = T.StructType([T.StructField("kind", T.StringType()), T.StructField("parts", PARTS)])
SEGMENT = T.StructType([T.StructField(n, T.DoubleType()) for n in ("x1", "y1", "x2", "y2")])


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Higher-order functions are interpreted, so an expression used twice is
    computed twice; binding it to a lambda variable computes it once."""
    return F.element_at(F.transform(F.array(value), body), 1)

# ---------------------------------------------------------------------------
# WKT parsing
# ---------------------------------------------------------------------------

_NUM = r"[-+]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:E[-+]?+[0-9]++)?+"
_PT = rf"{_NUM} {_NUM}"
_SEQ = rf"\({_PT}(?:,{_PT})*+\)"
_NEST2 = rf"\({_SEQ}(?:,{_SEQ})*+\)"
_NEST3 = rf"\({_NEST2}(?:,{_NEST2})*+\)"

# Grammar of each supported WKT kind after normalisation (upper case, single
# spaces, no spaces around parentheses and commas).
WKT_PATTERNS = {
    "POINT": rf"^POINT\({_PT}\)$",
    "LINESTRING": rf"^LINESTRING{_SEQ}$",
    "MULTILINESTRING": rf"^MULTILINESTRING{_NEST2}$",
    "POLYGON": rf"^POLYGON{_NEST2}$",
    "MULTIPOLYGON": rf"^MULTIPOLYGON{_NEST3}$",
}


def normalize_wkt(wkt: Column) -> Column:
    """Upper-case WKT with single spaces and none around ``(``, ``)`` and ``,``."""
    s = F.upper(F.trim(F.regexp_replace(wkt, r"\s+", " ")))
    return F.regexp_replace(s, r" ?([(),]) ?", "$1")


def _points(s: Column) -> Column:
    def pt(p: Column) -> Column:
        xy = F.split(p, " ")
        return F.struct(
            F.element_at(xy, 1).try_cast("double").alias("x"),
            F.element_at(xy, 2).try_cast("double").alias("y"),
        )

    return F.transform(F.split(s, ","), pt)


def _rings(s: Column) -> Column:
    return F.transform(F.split(s, r"\),\("), _points)


def parse_wkt(wkt: Column, kinds: tuple[str, ...] | None = None, allow_empty: bool = False) -> Column:
    """Parse WKT text into a geometry struct.

    Keyword case and white space are free.  Text that is null, ``EMPTY``, not
    one of ``kinds`` (default: all five supported kinds) or malformed gives
    null.  Polygon rings must have at least four vertices and end at their
    first vertex; line strings need at least two vertices.  With
    ``allow_empty``, ``<KIND> EMPTY`` gives a geometry with no parts.
    """
    kinds = kinds or tuple(WKT_PATTERNS)
    s = normalize_wkt(wkt)
    kind = F.regexp_extract(s, r"^([A-Z]+)", 1)
    body = F.regexp_replace(s, r"^[A-Z]+", "")
    n = F.length(body)

    def inner(k: int) -> Column:
        # body without k characters (parentheses) at each end
        return body.substr(F.lit(k + 1), n - 2 * k)

    member_poly = F.transform(F.split(inner(3), r"\)\),\(\("), _rings)
    parts = (
        F.when(kind == "MULTIPOLYGON", member_poly)
        .when(kind == "POLYGON", F.array(_rings(inner(2))))
        .when(kind == "MULTILINESTRING", F.transform(F.split(inner(2), r"\),\("), lambda r: F.array(_points(r))))
        .when(kind == "LINESTRING", F.array(F.array(_points(inner(1)))))
        .when(kind == "POINT", F.array(F.array(_points(inner(1)))))
    )
    ok = F.lit(False)
    for k in kinds:
        ok = ok | ((kind == k) & s.rlike(WKT_PATTERNS[k]))
    geom = F.struct(kind.alias("kind"), parts.alias("parts"))
    parsed = F.when(ok & well_formed(geom), geom)
    if not allow_empty:
        return parsed
    empty_kind = F.regexp_extract(s, r"^([A-Z]+) EMPTY$", 1)
    empty = F.struct(empty_kind.alias("kind"), F.array().cast(PARTS).alias("parts"))
    return F.when(empty_kind.isin(*kinds), empty).otherwise(parsed)


def well_formed(g: Column) -> Column:
    """Coordinates finite; polygon rings closed with >= 4 vertices; lines >= 2."""
    kind = g["kind"]
    is_poly = kind.isin("POLYGON", "MULTIPOLYGON")
    is_line = kind.isin("LINESTRING", "MULTILINESTRING")

    def ring_ok(r: Column) -> Column:
        finite = F.forall(r, lambda p: p["x"].isNotNull() & p["y"].isNotNull())
        closed = (F.size(r) >= 4) & (F.element_at(r, 1)["x"] == F.element_at(r, -1)["x"]) & (
            F.element_at(r, 1)["y"] == F.element_at(r, -1)["y"]
        )
        return finite & F.when(is_poly, closed).when(is_line, F.size(r) >= 2).otherwise(F.size(r) == 1)

    return F.forall(g["parts"], lambda m: F.forall(m, ring_ok))


def geometry_kind(g: Column) -> Column:
    return g["kind"]


# ---------------------------------------------------------------------------
# Constructors
# ---------------------------------------------------------------------------


def st_point(x: Column, y: Column) -> Column:
    """Point geometry from two coordinates (null if either is null)."""
    p = F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))
    g = F.struct(F.lit("POINT").alias("kind"), F.array(F.array(F.array(p))).alias("parts"))
    return F.when(x.isNotNull() & y.isNotNull(), g)


def box_ring(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Closed five-vertex ring of a box, counter-clockwise from the lower left."""
    def p(x: Column, y: Column) -> Column:
        return F.struct(x.alias("x"), y.alias("y"))

    return F.array(p(xmin, ymin), p(xmax, ymin), p(xmax, ymax), p(xmin, ymax), p(xmin, ymin))


def st_polygon_from_envelope(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    return F.struct(F.lit("POLYGON").alias("kind"), F.array(F.array(box_ring(xmin, ymin, xmax, ymax))).alias("parts"))


# ---------------------------------------------------------------------------
# Vertices, segments and boxes
# ---------------------------------------------------------------------------


def rings_of(g: Column) -> Column:
    """All rings of all members, flattened."""
    return F.flatten(g["parts"])


def vertices(g: Column) -> Column:
    """All vertices as written (closing vertices included)."""
    return F.flatten(F.flatten(g["parts"]))


def ring_segments(r: Column) -> Column:
    """Consecutive vertex pairs of one ring or line as ``{x1, y1, x2, y2}``."""
    pairs = F.zip_with(
        r,
        F.slice(r, 2, F.greatest(F.size(r), F.lit(1))),
        lambda a, b: F.struct(a["x"].alias("x1"), a["y"].alias("y1"), b["x"].alias("x2"), b["y"].alias("y2")),
    )
    return F.filter(pairs, lambda s: s["x2"].isNotNull())


def segments(g: Column) -> Column:
    """Every boundary segment of a geometry (all rings of all members)."""
    return F.flatten(F.transform(rings_of(g), ring_segments))


def bbox_struct(g: Column) -> Column:
    """``{xmin, ymin, xmax, ymax}`` of all vertices in one pass (null fields when empty)."""
    init = F.struct(*(F.lit(None).cast("double").alias(k) for k in ("xmin", "ymin", "xmax", "ymax")))

    def step(b, p):
        return F.struct(
            F.least(b["xmin"], p["x"]).alias("xmin"), F.least(b["ymin"], p["y"]).alias("ymin"),
            F.greatest(b["xmax"], p["x"]).alias("xmax"), F.greatest(b["ymax"], p["y"]).alias("ymax"),
        )

    return F.aggregate(vertices(g), init, step)


def bbox(g: Column) -> dict[str, Column]:
    b = bbox_struct(g)
    return {k: b[k] for k in ("xmin", "ymin", "xmax", "ymax")}


def with_bbox(df, geom_col: str, prefix: str = ""):
    """Add ``xmin, ymin, xmax, ymax`` columns of ``geom_col`` (one pass over the vertices)."""
    df = df.withColumn("_bbox", bbox_struct(F.col(geom_col)))
    for k in ("xmin", "ymin", "xmax", "ymax"):
        df = df.withColumn(prefix + k, F.col("_bbox")[k])
    return df.drop("_bbox")


def n_vertices(g: Column) -> Column:
    return F.size(vertices(g))


def n_rings(g: Column) -> Column:
    return F.size(rings_of(g))


# ---------------------------------------------------------------------------
# Point predicates (exact on the stored doubles for vertices and axis-parallel
# edges; the crossing test uses no division)
# ---------------------------------------------------------------------------


def _cross(s: Column, px: Column, py: Column) -> Column:
    return (s["x2"] - s["x1"]) * (py - s["y1"]) - (s["y2"] - s["y1"]) * (px - s["x1"])


def on_segment(s: Column, px: Column, py: Column) -> Column:
    return (
        (_cross(s, px, py) == 0)
        & (px >= F.least(s["x1"], s["x2"])) & (px <= F.greatest(s["x1"], s["x2"]))
        & (py >= F.least(s["y1"], s["y2"])) & (py <= F.greatest(s["y1"], s["y2"]))
    )


def on_boundary(segs: Column, px: Column, py: Column) -> Column:
    """The point lies on one of the segments."""
    return F.exists(segs, lambda s: on_segment(s, px, py))


def crossings(segs: Column, px: Column, py: Column) -> Column:
    """Number of segments crossed by the ray from the point towards +x."""
    def crosses(s: Column) -> Column:
        straddles = (s["y1"] > py) != (s["y2"] > py)
        return straddles & (_cross(s, px, py) * (s["y2"] - s["y1"]) > 0)

    return F.size(F.filter(segs, crosses))


def parity_inside(segs: Column, px: Column, py: Column) -> Column:
    """Even-odd rule: inside the area bounded by the segments, holes excluded."""
    return (crossings(segs, px, py) % 2) == 1


def covers_point(segs: Column, px: Column, py: Column) -> Column:
    """Point inside the area or on its boundary (not strictly inside a hole)."""
    return on_boundary(segs, px, py) | parity_inside(segs, px, py)


def contains_point_strict(segs: Column, px: Column, py: Column) -> Column:
    """Point in the interior: on no ring and not inside a hole."""
    return ~on_boundary(segs, px, py) & parity_inside(segs, px, py)


# ---------------------------------------------------------------------------
# Measures
# ---------------------------------------------------------------------------


def ring_signed_area(r: Column) -> Column:
    """Shoelace area (counter-clockwise positive), taken about the first vertex."""
    x0 = F.element_at(r, 1)["x"]
    y0 = F.element_at(r, 1)["y"]
    terms = F.transform(
        ring_segments(r),
        lambda s: (s["x1"] - x0) * (s["y2"] - y0) - (s["x2"] - x0) * (s["y1"] - y0),
    )
    return F.aggregate(terms, F.lit(0.0), lambda a, t: a + t) / 2


def member_area(m: Column) -> Column:
    """Area of one polygon: shell less holes (absolute values)."""
    return let(
        F.transform(m, lambda r: F.abs(ring_signed_area(r))),
        lambda areas: F.aggregate(areas, F.lit(0.0), lambda a, t: a + t, lambda a: 2 * F.element_at(areas, 1) - a),
    )


def area(g: Column) -> Column:
    """Planar area; holes subtracted, members summed; 0 for lines and points."""
    per_member = F.transform(g["parts"], lambda m: F.when(F.size(m) > 0, member_area(m)).otherwise(0.0))
    a = F.aggregate(per_member, F.lit(0.0), lambda acc, t: acc + t)
    return F.when(g["kind"].isin("POLYGON", "MULTIPOLYGON"), a).otherwise(F.when(g.isNotNull(), F.lit(0.0)))


def length(g: Column) -> Column:
    """Sum of segment lengths over all rings and members."""
    return F.aggregate(
        F.transform(segments(g), lambda s: F.hypot(s["x2"] - s["x1"], s["y2"] - s["y1"])),
        F.lit(0.0),
        lambda a, t: a + t,
    )


def centroid(g: Column) -> Column:
    """Area-weighted centroid of a (multi)polygon with holes subtracted.

    Each ring's moments are taken about a common origin (the first vertex)
    and signed so shells add and holes subtract whatever their orientation.
    Intermediate values are bound once (``let``, ``finish``) so nothing is
    recomputed."""
    zero = F.struct(F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))

    def with_origin(o: Column) -> Column:
        ox, oy = o["x"], o["y"]

        def ring_moments(r: Column, is_shell: Column) -> Column:
            def step(acc: Column, s: Column) -> Column:
                x1, y1 = s["x1"] - ox, s["y1"] - oy
                x2, y2 = s["x2"] - ox, s["y2"] - oy
                c = x1 * y2 - x2 * y1
                return F.struct(
                    (acc["a"] + c).alias("a"), (acc["mx"] + (x1 + x2) * c).alias("mx"),
                    (acc["my"] + (y1 + y2) * c).alias("my"),
                )

            def signed(m: Column) -> Column:
                sign = F.when(m["a"] >= 0, 1.0).otherwise(-1.0) * F.when(is_shell, 1.0).otherwise(-1.0)
                return F.struct((m["a"] * sign).alias("a"), (m["mx"] * sign).alias("mx"), (m["my"] * sign).alias("my"))

            return F.aggregate(ring_segments(r), zero, step, signed)

        per_ring = F.flatten(F.transform(g["parts"], lambda m: F.transform(m, lambda r, i: ring_moments(r, i == 0))))

        def add(acc: Column, t: Column) -> Column:
            return F.struct((acc["a"] + t["a"]).alias("a"), (acc["mx"] + t["mx"]).alias("mx"),
                            (acc["my"] + t["my"]).alias("my"))

        def finish(t: Column) -> Column:
            return F.when(t["a"] != 0, F.struct((ox + t["mx"] / (t["a"] * 3)).alias("x"),
                                                (oy + t["my"] / (t["a"] * 3)).alias("y")))

        return F.aggregate(per_ring, zero, add, finish)

    return let(F.element_at(vertices(g), 1), with_origin)


# ---------------------------------------------------------------------------
# Distances
# ---------------------------------------------------------------------------


def point_segment_distance(s: Column, px: Column, py: Column) -> Column:
    """Distance from a point to a segment (a degenerate segment is a point)."""
    dx = s["x2"] - s["x1"]
    dy = s["y2"] - s["y1"]
    l2 = dx * dx + dy * dy
    t = F.when(l2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.try_divide((px - s["x1"]) * dx + (py - s["y1"]) * dy, l2)))).otherwise(0.0)
    return F.hypot(px - (s["x1"] + t * dx), py - (s["y1"] + t * dy))


def point_segments_distance(segs: Column, px: Column, py: Column) -> Column:
    """Minimum distance from a point to any of the segments (null when none)."""
    return F.array_min(F.transform(segs, lambda s: point_segment_distance(s, px, py)))


def point_area_distance(segs: Column, px: Column, py: Column) -> Column:
    """Distance from a point to a polygonal area: 0 inside or on it."""
    return F.when(parity_inside(segs, px, py), F.lit(0.0)).otherwise(point_segments_distance(segs, px, py))


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segments_intersect(a: Column, b: Column) -> Column:
    """Closed segments share at least one point (collinear overlaps included)."""
    o1 = _orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"])
    o2 = _orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"])
    o3 = _orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"])
    o4 = _orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"])
    boxes = (
        (F.least(a["x1"], a["x2"]) <= F.greatest(b["x1"], b["x2"]))
        & (F.least(b["x1"], b["x2"]) <= F.greatest(a["x1"], a["x2"]))
        & (F.least(a["y1"], a["y2"]) <= F.greatest(b["y1"], b["y2"]))
        & (F.least(b["y1"], b["y2"]) <= F.greatest(a["y1"], a["y2"]))
    )
    proper = (o1 != o2) & (o3 != o4)
    touching = (
        ((o1 == 0) & on_segment(a, b["x1"], b["y1"]))
        | ((o2 == 0) & on_segment(a, b["x2"], b["y2"]))
        | ((o3 == 0) & on_segment(b, a["x1"], a["y1"]))
        | ((o4 == 0) & on_segment(b, a["x2"], a["y2"]))
    )
    return boxes & (proper | touching)


def segment_segment_distance(a: Column, b: Column) -> Column:
    d = F.least(
        point_segment_distance(b, a["x1"], a["y1"]),
        point_segment_distance(b, a["x2"], a["y2"]),
        point_segment_distance(a, b["x1"], b["y1"]),
        point_segment_distance(a, b["x2"], b["y2"]),
    )
    return F.when(segments_intersect(a, b), F.lit(0.0)).otherwise(d)


def segment_meets_box(s: Column, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Closed segment and closed box share a point (separating-axis test)."""
    in_range = (
        (F.least(s["x1"], s["x2"]) <= xmax) & (F.greatest(s["x1"], s["x2"]) >= xmin)
        & (F.least(s["y1"], s["y2"]) <= ymax) & (F.greatest(s["y1"], s["y2"]) >= ymin)
    )
    c = [
        F.signum(_cross(s, cx, cy))
        for cx, cy in ((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))
    ]
    all_pos = (c[0] > 0) & (c[1] > 0) & (c[2] > 0) & (c[3] > 0)
    all_neg = (c[0] < 0) & (c[1] < 0) & (c[2] < 0) & (c[3] < 0)
    return in_range & ~all_pos & ~all_neg


# ---------------------------------------------------------------------------
# Output
# ---------------------------------------------------------------------------


def format_coord(v: Column) -> Column:
    """Shortest text that reads back to the same double."""
    return v.cast("string")


def to_wkt(g: Column) -> Column:
    """Geometry struct back to WKT text (coordinates round-trip exactly)."""
    def pts(r: Column) -> Column:
        return F.array_join(F.transform(r, lambda p: F.concat_ws(" ", format_coord(p["x"]), format_coord(p["y"]))), ", ")

    def seq(r: Column) -> Column:
        return F.concat(F.lit("("), pts(r), F.lit(")"))

    def poly(m: Column) -> Column:
        return F.concat(F.lit("("), F.array_join(F.transform(m, seq), ", "), F.lit(")"))

    parts = g["parts"]
    kind = g["kind"]
    body = (
        F.when(kind == "POINT", seq(F.element_at(F.element_at(parts, 1), 1)))
        .when(kind == "LINESTRING", seq(F.element_at(F.element_at(parts, 1), 1)))
        .when(kind == "MULTILINESTRING", F.concat(F.lit("("), F.array_join(F.transform(parts, lambda m: seq(F.element_at(m, 1))), ", "), F.lit(")")))
        .when(kind == "POLYGON", poly(F.element_at(parts, 1)))
        .when(kind == "MULTIPOLYGON", F.concat(F.lit("("), F.array_join(F.transform(parts, poly), ", "), F.lit(")")))
    )
    return F.concat(kind, F.lit(" "), body)


def ring_simple(r: Column) -> Column:
    """No two non-adjacent segments of a closed ring meet (the ring does not cross itself)."""
    segs = F.transform(ring_segments(r), lambda s, i: F.struct(s.alias("s"), i.alias("i")))
    n = F.size(segs)

    def clash(a: Column, b: Column) -> Column:
        adjacent = (b["i"] <= a["i"] + 1) | ((a["i"] == 0) & (b["i"] == n - 1))
        return ~adjacent & segments_intersect(a["s"], b["s"])

    return ~F.exists(segs, lambda a: F.exists(segs, lambda b: clash(a, b)))


def rings_simple(g: Column) -> Column:
    """Every ring of the geometry is simple."""
    return F.forall(rings_of(g), ring_simple)


def at(arr: Column, i) -> Column:
    """1-based array element (negative from the end), null when out of range."""
    return F.try_element_at(arr, i if isinstance(i, Column) else F.lit(i))


def segments_cross(a: Column, b: Column) -> Column:
    """Proper crossing: the segments meet at a single point interior to both."""
    o1 = _orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"])
    o2 = _orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"])
    o3 = _orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"])
    o4 = _orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"])
    return (o1 * o2 < 0) & (o3 * o4 < 0)


def oriented(g: Column) -> Column:
    """Polygon rings reoriented so the area lies on the left of every edge:
    shells counter-clockwise, holes clockwise."""
    def member(m: Column) -> Column:
        return F.transform(m, lambda r, i: let(ring_signed_area(r), lambda a: F.when(
            ((i == 0) & (a < 0)) | ((i > 0) & (a > 0)), F.reverse(r)).otherwise(r)))

    return F.struct(g["kind"].alias("kind"), F.transform(g["parts"], member).alias("parts"))


def map_vertices(g: Column, fn) -> Column:
    """Apply ``fn`` (a function of one ``{x, y}`` struct column returning a new
    ``{x, y}`` struct) to every vertex of every ring of a geometry."""
    parts = F.transform(g["parts"], lambda m: F.transform(m, lambda r: F.transform(r, fn)))
    return F.when(g.isNotNull(), F.struct(g["kind"].alias("kind"), parts.alias("parts")))
