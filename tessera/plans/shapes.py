"""Per-shape jobs over zones, landmarks and street edges: ingest with
quarantine, boxes, measures, parts and vertices, reprojection, hulls,
simplification and GeoJSON export.  All are row-wise projections (no
shuffle) except where distinct rows or per-zone sums are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import crs
from tessera.functions import geometry as G
from tessera.functions.kernels import convex_hull_ring, simplify_counts
from tessera.plans import inputs as I
from tessera.session import fresh_dir, write_parquet


def _out(spark, out, name):
    return out or fresh_dir(spark, name)


# ---------------------------------------------------------------------------
# Zones
# ---------------------------------------------------------------------------


def zone_wkt_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per zone row with its parse summary; rows that do not parse go,
    with their raw text, to a quarantine table beside the output."""
    base = _out(spark, out, "zone_wkt_ingest")
    z = I.zone_rows(spark, data_dir)
    g = F.col("geom")
    res = z.select(
        "zone_id",
        g["kind"].alias("kind"),
        F.when(g.isNotNull(), F.size(g["parts"])).cast("int").alias("n_polygons"),
        F.when(g.isNotNull(), G.n_rings(g)).cast("int").alias("n_rings"),
        F.when(g.isNotNull(), G.n_vertices(g)).cast("int").alias("n_vertices"),
        g.isNotNull().alias("parsed"),
    )
    write_parquet(z.filter(g.isNull()).select("zone_id", "borough", "zone_name", "service_zone", "wkt"),
                  f"{base}/quarantine")
    return write_parquet(res, f"{base}/zones")


def _parsed_zones(spark, data_dir) -> DataFrame:
    return I.zone_rows(spark, data_dir).filter(F.col("geom").isNotNull())


def zone_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    z = G.with_bbox(_parsed_zones(spark, data_dir), "geom")
    box = G.st_polygon_from_envelope(F.col("xmin"), F.col("ymin"), F.col("xmax"), F.col("ymax"))
    return z.select("zone_id", "xmin", "ymin", "xmax", "ymax", G.to_wkt(box).alias("box_wkt"))


def zone_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed_zones(spark, data_dir).groupBy("zone_id").agg(F.sum(G.area(F.col("geom"))).alias("area"))


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    z = _parsed_zones(spark, data_dir).withColumn("c", G.centroid(F.col("geom")))
    return z.select("zone_id", F.col("c.x").alias("cx"), F.col("c.y").alias("cy"))


def zone_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    z = _parsed_zones(spark, data_dir).select("zone_id", "zone_name", F.posexplode(F.col("geom.parts")).alias("part", "m"))
    return z.select("zone_id", "zone_name", F.col("part").cast("int"), F.size("m").cast("int").alias("n_rings"),
                    G.member_area(F.col("m")).alias("area"))


def zone_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    z = _parsed_zones(spark, data_dir).select("zone_id", F.posexplode(F.col("geom.parts")).alias("part", "m"))
    z = z.select("zone_id", "part", F.posexplode("m").alias("ring", "r"))
    z = z.select("zone_id", "part", "ring", F.posexplode(F.slice("r", 1, F.size("r") - 1)).alias("seq", "p"))
    return z.select("zone_id", F.col("part").cast("int"), F.col("ring").cast("int"), F.col("seq").cast("int"),
                    F.col("p.x").alias("x"), F.col("p.y").alias("y"))


def zone_web_mercator(spark: SparkSession, data_dir: str, src: str = "EPSG:4326", dst: str = "EPSG:3857") -> DataFrame:
    """Projected bounding box of every parsable zone row (raises for unsupported codes)."""
    g = crs.transform_geometry(F.col("geom"), src, dst)
    b = G.bbox(g)
    return _parsed_zones(spark, data_dir).select("zone_id", *(b[k].alias(k) for k in ("xmin", "ymin", "xmax", "ymax")))


def zone_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    z = _parsed_zones(spark, data_dir).withColumn("hull", convex_hull_ring(G.vertices(F.col("geom"))))
    return z.select(
        "zone_id",
        (F.size("hull") - 1).cast("int").alias("hull_vertices"),
        F.abs(G.ring_signed_area(F.col("hull"))).alias("hull_area"),
    )


def zones_to_geojson(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Each parsable zone row as a GeoJSON Feature line; written as a text folder."""
    path = _out(spark, out, "zones_geojson")
    feats = _parsed_zones(spark, data_dir).select("zone_id", geojson_feature(
        F.col("geom"), ["zone_id", "borough", "zone_name", "service_zone"]).alias("feature"))
    feats.select("feature").write.mode("overwrite").text(path)
    return feats


def geojson_geometry(g):
    """GeoJSON geometry struct (type and nested coordinate arrays) of a geometry."""
    def ring(r):
        return F.transform(r, lambda p: F.array(p["x"], p["y"]))

    def poly(m):
        return F.transform(m, ring)

    kind = g["kind"]
    parts = g["parts"]
    gtype = (F.when(kind == "POLYGON", "Polygon").when(kind == "MULTIPOLYGON", "MultiPolygon")
             .when(kind == "LINESTRING", "LineString").when(kind == "MULTILINESTRING", "MultiLineString")
             .when(kind == "POINT", "Point"))
    return gtype, {
        "POLYGON": F.to_json(poly(F.element_at(parts, 1))),
        "MULTIPOLYGON": F.to_json(F.transform(parts, poly)),
        "LINESTRING": F.to_json(ring(F.element_at(F.element_at(parts, 1), 1))),
        "MULTILINESTRING": F.to_json(F.transform(parts, lambda m: ring(F.element_at(m, 1)))),
        "POINT": F.to_json(F.array(F.element_at(F.element_at(F.element_at(parts, 1), 1), 1)["x"],
                                   F.element_at(F.element_at(F.element_at(parts, 1), 1), 1)["y"])),
    }


def geojson_feature(g, prop_cols: list[str]):
    """Feature JSON text: type, geometry and properties (nulls kept as JSON null)."""
    gtype, coords = geojson_geometry(g)
    coord_json = F.lit(None).cast("string")
    for k, c in coords.items():
        coord_json = F.when(g["kind"] == k, c).otherwise(coord_json)
    props = F.to_json(F.struct(*[F.col(c) for c in prop_cols]), {"ignoreNullFields": "false"})
    return F.concat(
        F.lit('{"type":"Feature","geometry":{"type":"'), gtype, F.lit('"'),
        F.lit(',"coordinates":'), coord_json, F.lit('},"properties":'), props, F.lit("}"),
    )


def zones_covering_point(spark: SparkSession, data_dir: str,
                         points=((1, -73.973010, 40.763201), (2, -74.075, 40.705))) -> DataFrame:
    """Reverse range query: zone rows whose polygon covers each query point."""
    z = _parsed_zones(spark, data_dir).withColumn("segs", G.segments(F.col("geom")))
    z = G.with_bbox(z, "geom")
    out = None
    for qid, qx, qy in points:
        hit = (
            z.filter((F.col("xmin") <= qx) & (F.col("xmax") >= qx) & (F.col("ymin") <= qy) & (F.col("ymax") >= qy))
            .filter(G.covers_point(F.col("segs"), F.lit(qx), F.lit(qy)))
            .select(F.lit(qid).cast("int").alias("query_id"), "zone_id", "zone_name")
        )
        out = hit if out is None else out.unionByName(hit)
    return out


# ---------------------------------------------------------------------------
# Landmarks
# ---------------------------------------------------------------------------


def landmark_wkb_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One row per landmark with kind, ring count and box; undecodable rows are
    written with their raw hex to a quarantine table."""
    base = _out(spark, out, "landmark_wkb_ingest")
    lm = I.landmark_rows(spark, data_dir)
    g = F.col("geom")
    b = G.bbox(g)
    res = lm.select(
        "landmark_id", g["kind"].alias("kind"), F.when(g.isNotNull(), G.n_rings(g)).cast("int").alias("n_rings"),
        *(F.when(g.isNotNull(), b[k]).alias(k) for k in ("xmin", "ymin", "xmax", "ymax")),
    )
    write_parquet(lm.filter(g.isNull()).select("landmark_id", "category", "name", "geom_wkb"), f"{base}/quarantine")
    return write_parquet(res, f"{base}/landmarks")


def landmark_state_plane(spark: SparkSession, data_dir: str, zones=(401, 403)) -> DataFrame:
    """Landmark vertices projected to state-plane zones: projected box per landmark and zone."""
    lm = I.landmark_rows(spark, data_dir).filter(F.col("geom").isNotNull())
    v = lm.select("landmark_id", F.explode(G.vertices(F.col("geom"))).alias("p"))
    out = None
    for z in zones:
        x, y = crs.state_plane_xy(F.col("p.x"), F.col("p.y"), z)
        part = v.select("landmark_id", F.lit(z).alias("zone"), x.alias("x"), y.alias("y"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("landmark_id", "zone").agg(
        F.count(F.lit(1)).alias("n_vertices"), F.min("x").alias("xmin"), F.min("y").alias("ymin"),
        F.max("x").alias("xmax"), F.max("y").alias("ymax"),
    )


# ---------------------------------------------------------------------------
# Street edges
# ---------------------------------------------------------------------------


def normalize_name(c):
    """Trimmed, inner white-space runs collapsed to one space, lower case."""
    return F.lower(F.trim(F.regexp_replace(c, r"\s+", " ")))


def edge_wkt_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    base = _out(spark, out, "edge_wkt_ingest")
    e = I.edge_rows(spark, data_dir).dropDuplicates(["edge_id"])
    g = F.col("geom")
    ok = g.isNotNull() & (F.size(g["parts"]) > 0)
    b = G.bbox(g)
    res = e.select(
        "edge_id", normalize_name(F.col("street_name")).alias("street_name_norm"), ok.alias("parsed"),
        F.when(ok, F.size(g["parts"])).cast("int").alias("n_parts"),
        F.when(ok, G.n_vertices(g)).cast("int").alias("n_vertices"),
        *(F.when(ok, b[k]).alias(k) for k in ("xmin", "ymin", "xmax", "ymax")),
    )
    write_parquet(e.filter(~ok | g.isNull()).select("edge_id", "street_name", "road_class", "wkt"), f"{base}/quarantine")
    return write_parquet(res, f"{base}/edges")


def edge_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    e = I.edge_rows(spark, data_dir).filter(F.col("geom").isNotNull()).dropDuplicates(["edge_id"])
    return e.groupBy("road_class").agg(
        F.count(F.lit(1)).alias("edges"), F.sum(G.length(F.col("geom"))).alias("total_length")
    )


def edge_within_range(spark: SparkSession, data_dir: str, box=(-74.1, 40.65, -74.0, 40.75),
                      circle=(-74.075, 40.705, 0.02)) -> DataFrame:
    """Edges whose whole bounding box lies in a closed box, or in a closed circle."""
    bx0, by0, bx1, by1 = box
    cx, cy, r = circle
    e = I.edge_shapes(spark, data_dir)
    in_box = (F.col("xmin") >= bx0) & (F.col("xmax") <= bx1) & (F.col("ymin") >= by0) & (F.col("ymax") <= by1)
    corners = [(F.col(a), F.col(b)) for a in ("xmin", "xmax") for b in ("ymin", "ymax")]
    in_circle = None
    for x, y in corners:
        c = F.hypot(x - cx, y - cy) <= r
        in_circle = c if in_circle is None else in_circle & c
    res = e.select("edge_id", in_box.alias("in_box"), in_circle.alias("in_circle"))
    return res.filter(F.col("in_box") | F.col("in_circle"))


def edge_simplify(spark: SparkSession, data_dir: str, tolerance: float = 0.0005) -> DataFrame:
    """Douglas-Peucker per line part; edges whose box area is at most one pixel
    (tolerance squared) are dropped first."""
    e = I.edge_shapes(spark, data_dir)
    e = e.filter((F.col("xmax") - F.col("xmin")) * (F.col("ymax") - F.col("ymin")) > tolerance * tolerance)
    lines = e.select("edge_id", G.n_vertices(F.col("geom")).cast("int").alias("n_before"),
                     F.explode(G.rings_of(F.col("geom"))).alias("line"))
    kept = simplify_counts(tolerance)(F.col("line.x"), F.col("line.y"))
    return lines.select("edge_id", "n_before", kept.alias("kept")).groupBy("edge_id", "n_before").agg(
        F.sum("kept").cast("int").alias("n_after"))
