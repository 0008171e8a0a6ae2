"""Prepared inputs shared by the jobs: parsed zones, decoded landmarks,
parsed street edges and located pickups.  Each is a lazy DataFrame over the
tables in ``data_dir``; nothing is collected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import geometry as G
from tessera.functions.geometry import parse_wkt
from tessera.sources.tables import read_table
from tessera.sources.wkb import from_hex_wkb

# Benchmark window and the city frame, in degrees (lon, lat).
WINDOW = (-74.25, 40.5, -73.7, 40.9)
FRAME = (-74.26, 40.49, -73.69, 40.92)
# Fixed query point of the benchmark kNN and circle jobs.
QUERY_POINT = (-73.973010, 40.763201)

POLYGONAL = ("POLYGON", "MULTIPOLYGON")
LINEAR = ("LINESTRING", "MULTILINESTRING")


def pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pickups")


def located_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups rows with a non-null pickup point."""
    return pickups(spark, data_dir).filter(F.col("pickup_lon").isNotNull() & F.col("pickup_lat").isNotNull())


def in_box(x: str, y: str, box: tuple[float, float, float, float]):
    x0, y0, x1, y1 = box
    return F.col(x).between(x0, x1) & F.col(y).between(y0, y1)


def zone_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """taxi_zones with ``geom`` parsed (null when the WKT does not parse)."""
    return read_table(spark, data_dir, "taxi_zones").withColumn("geom", parse_wkt(F.col("wkt"), POLYGONAL))


def zone_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zone_id: the union of its parsable rows as one segment list
    plus its bounding box.  Rows of one zone never overlap, so the even-odd
    rule over the combined segments is the union's interior."""
    z = zone_rows(spark, data_dir).filter(F.col("geom").isNotNull())
    z = G.with_bbox(z.withColumn("segs", G.segments(F.col("geom"))), "geom")
    return z.groupBy("zone_id").agg(
        F.flatten(F.collect_list("segs")).alias("segs"),
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"),
    )


def landmark_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """landmarks with ``geom`` decoded from hex WKB (null when undecodable) and
    ``simple`` (no ring crosses itself)."""
    lm = read_table(spark, data_dir, "landmarks").withColumn("geom", from_hex_wkb(F.col("geom_wkb")))
    return lm.withColumn("simple", G.rings_simple(F.col("geom")))


def landmark_shapes(spark: SparkSession, data_dir: str, *, simple_only: bool = True) -> DataFrame:
    """Decodable landmarks with segments, bounding box and one vertex."""
    lm = landmark_rows(spark, data_dir).filter(F.col("geom").isNotNull())
    if simple_only:
        lm = lm.filter(F.col("simple"))
    lm = lm.withColumn("segs", G.segments(F.col("geom"))).withColumn("v0", F.element_at(G.vertices(F.col("geom")), 1))
    return G.with_bbox(lm, "geom")


def edge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """street_edges with ``geom`` parsed as (multi)line strings; ``EMPTY`` parses
    to a geometry with no parts, null or malformed text to null."""
    return read_table(spark, data_dir, "street_edges").withColumn(
        "geom", parse_wkt(F.col("wkt"), LINEAR, allow_empty=True)
    )


def edge_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsable non-empty edges with segments and bounding box."""
    e = edge_rows(spark, data_dir).filter(F.col("geom").isNotNull() & (F.size(F.col("geom.parts")) > 0))
    e = e.dropDuplicates(["edge_id"])
    e = e.withColumn("segs", G.segments(F.col("geom")))
    return G.with_bbox(e, "geom")


def has_tag_key(tags: str, key: str):
    """Some tag's key, trimmed, equals ``key`` exactly (case kept)."""
    return F.exists(F.col(tags), lambda t: F.trim(t["k"]) == key)


def amenity_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """OSM nodes carrying an ``amenity`` tag: the points of interest."""
    return read_table(spark, data_dir, "osm_nodes").filter(has_tag_key("tags", "amenity"))
