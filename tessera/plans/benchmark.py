"""The benchmark jobs: range, kNN and spatial joins over points, lines and
polygons, and the per-zone pickup count.

Each job reads the tables in ``data_dir`` and returns a DataFrame; jobs that
publish a table write it as Parquet under ``out`` (default: a fresh folder in
the session's work folder) and return the stored table, which also cuts the
lineage for whatever reads it next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.operators.joins import point_polygon_join
from tessera.plans import inputs as I
from tessera.session import fresh_dir, write_parquet

PICKUP_COLUMNS = ["trip_id", "cab_id", "pickup_ts", "pickup_lon", "pickup_lat"]


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or fresh_dir(spark, name)


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Top k rows by ``order`` (planned as TakeOrderedAndProject) with rank 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------------------
# Range
# ---------------------------------------------------------------------------


def pickups_in_window(spark: SparkSession, data_dir: str, window=I.WINDOW) -> DataFrame:
    """Pickups rows whose point lies in the closed window (repeats kept).

    Plain comparisons on the coordinate columns reach the Parquet scan as
    pushed filters, so row groups outside the window are skipped."""
    return I.pickups(spark, data_dir).filter(I.in_box("pickup_lon", "pickup_lat", window)).select(*PICKUP_COLUMNS)


def pickup_range_query(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return write_parquet(pickups_in_window(spark, data_dir), _out(spark, out, "pickup_range"))


def edge_range_query(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Street edge rows lying wholly in the closed window (every vertex inside)."""
    x0, y0, x1, y1 = I.WINDOW
    e = I.edge_rows(spark, data_dir).filter(F.col("geom").isNotNull())
    v = G.vertices(F.col("geom"))
    inside = F.forall(v, lambda p: p["x"].between(x0, x1) & p["y"].between(y0, y1))
    res = e.filter((F.size(v) > 0) & inside).select(
        "edge_id", "road_class", F.size(v).cast("int").alias("n_vertices")
    )
    return write_parquet(res, _out(spark, out, "edge_range"))


def polygon_meets_box(segs, v0, xmin, ymin, xmax, ymax, bx0, by0, bx1, by1):
    """Polygon area and closed box share a point."""
    boxes = (xmin <= bx1) & (bx0 <= xmax) & (ymin <= by1) & (by0 <= ymax)
    vertex_in = v0["x"].between(bx0, bx1) & v0["y"].between(by0, by1)
    edge_hit = F.exists(segs, lambda s: G.segment_meets_box(s, F.lit(bx0), F.lit(by0), F.lit(bx1), F.lit(by1)))
    box_in = G.covers_point(segs, F.lit(bx0), F.lit(by0))
    return boxes & (vertex_in | edge_hit | box_in)


def landmark_range_query(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Landmarks whose polygon meets the closed window, with ``fully_inside``."""
    x0, y0, x1, y1 = I.WINDOW
    lm = I.landmark_shapes(spark, data_dir, simple_only=False)
    hit = polygon_meets_box(F.col("segs"), F.col("v0"), F.col("xmin"), F.col("ymin"), F.col("xmax"),
                            F.col("ymax"), x0, y0, x1, y1)
    full = F.forall(G.vertices(F.col("geom")), lambda p: p["x"].between(x0, x1) & p["y"].between(y0, y1))
    res = lm.filter(hit).select("landmark_id", "category", full.alias("fully_inside"))
    return write_parquet(res, _out(spark, out, "landmark_range"))


# ---------------------------------------------------------------------------
# kNN
# ---------------------------------------------------------------------------


def pickup_knn_query(spark: SparkSession, data_dir: str, k: int = 100, point=I.QUERY_POINT) -> DataFrame:
    return nearest_pickups(I.located_pickups(spark, data_dir), k, point)


def nearest_pickups(located: DataFrame, k: int, point: tuple[float, float]) -> DataFrame:
    """The ``k`` rows nearest to ``point`` by planar distance, ties by trip_id, then ingested_at."""
    qx, qy = point
    p = located.withColumn(
        "distance", F.hypot(F.col("pickup_lon") - qx, F.col("pickup_lat") - qy)
    )
    top = _ranked(p, [F.col("distance"), F.col("trip_id"), F.col("ingested_at")], k)
    return top.select("rank", "trip_id", "pickup_lon", "pickup_lat", "distance")


def edge_knn_query(spark: SparkSession, data_dir: str, k: int = 100, point=I.QUERY_POINT) -> DataFrame:
    qx, qy = point
    e = I.edge_rows(spark, data_dir).filter(F.col("geom").isNotNull())
    e = e.withColumn("distance", G.point_segments_distance(G.segments(F.col("geom")), F.lit(qx), F.lit(qy)))
    top = _ranked(e.filter(F.col("distance").isNotNull()), [F.col("distance"), F.col("edge_id")], k)
    return top.select("rank", "edge_id", "distance")


def landmark_knn_query(spark: SparkSession, data_dir: str, k: int = 100, point=I.QUERY_POINT) -> DataFrame:
    qx, qy = point
    lm = I.landmark_shapes(spark, data_dir)
    lm = lm.withColumn("distance", G.point_area_distance(F.col("segs"), F.lit(qx), F.lit(qy)))
    top = _ranked(lm, [F.col("distance"), F.col("landmark_id")], k)
    return top.select("rank", "landmark_id", "category", "distance")


# ---------------------------------------------------------------------------
# Point-in-polygon joins and counts
# ---------------------------------------------------------------------------


def pickup_zone_pairs(spark: SparkSession, data_dir: str, mode: str = "covers", x: str = "pickup_lon",
                      y: str = "pickup_lat", pickups: DataFrame | None = None) -> DataFrame:
    """Pickups rows paired with every zone covering (or strictly containing) their point."""
    p = pickups if pickups is not None else I.pickups(spark, data_dir)
    return point_polygon_join(p, I.zone_shapes(spark, data_dir), x=x, y=y, mode=mode)


def zone_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """taxi_zones rows whose WKT does not parse, with the raw text."""
    return I.zone_rows(spark, data_dir).filter(F.col("geom").isNull()).select("zone_id", "zone_name", "wkt")


def pickup_zone_join(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    base = _out(spark, out, "pickup_zone_join")
    write_parquet(zone_parse_report(spark, data_dir), f"{base}/rejected_zones")
    pairs = pickup_zone_pairs(spark, data_dir).select("trip_id", "zone_id")
    return write_parquet(pairs, f"{base}/pairs")


def zone_pickup_counts(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pickups per zone (boundary counts); a partial count per task, then one small shuffle."""
    counts = pickup_zone_pairs(spark, data_dir).groupBy("zone_id").agg(F.count(F.lit(1)).alias("pickups"))
    return write_parquet(counts, _out(spark, out, "zone_pickup_counts"))


def zone_pickup_counts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return pickup_zone_pairs(spark, data_dir, mode="strict").groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("pickups")
    )


def landmark_pickup_join(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pairs of simple landmark polygons and pickups rows they cover."""
    lm = I.landmark_shapes(spark, data_dir).select("landmark_id", "segs", "xmin", "ymin", "xmax", "ymax")
    pairs = point_polygon_join(I.pickups(spark, data_dir).select("trip_id", "pickup_lon", "pickup_lat"), lm,
                               x="pickup_lon", y="pickup_lat").select("landmark_id", "trip_id")
    return write_parquet(pairs, _out(spark, out, "landmark_pickup_join"))


# Reference SQL (DuckDB, tables as views by name) for the jobs with a closed form.
PICKUPS_IN_WINDOW_SQL = """
SELECT trip_id, cab_id, pickup_ts, pickup_lon, pickup_lat
FROM pickups
WHERE pickup_lon BETWEEN -74.25 AND -73.7 AND pickup_lat BETWEEN 40.5 AND 40.9
"""

NEAREST_PICKUPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY distance, trip_id, ingested_at) AS INTEGER) AS rank,
       trip_id, pickup_lon, pickup_lat, distance
FROM (SELECT trip_id, pickup_lon, pickup_lat, ingested_at,
             sqrt((pickup_lon + 73.973010) * (pickup_lon + 73.973010)
                  + (pickup_lat - 40.763201) * (pickup_lat - 40.763201)) AS distance
      FROM pickups WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL)
ORDER BY distance, trip_id, ingested_at
LIMIT 100
"""
