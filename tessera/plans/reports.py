"""Reports written as SQL text over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.sql_geometry import drop_geometry_functions, register_geometry_functions
from tessera.session import fresh_dir, write_parquet
from tessera.sources.tables import read_table

# Neighbours are found by shared grid cells of 0.05 degrees, so no step compares all shapes with all boroughs.
BOROUGH_REPORT = """
WITH zones AS (SELECT borough, st_geom_from_text(wkt) AS shape FROM taxi_zones WHERE borough IS NOT NULL),
boroughs AS (SELECT borough, st_union_agg(shape) AS land FROM zones WHERE shape IS NOT NULL GROUP BY borough),
boxes AS (SELECT borough, st_envelope_agg(shape) AS box FROM zones WHERE shape IS NOT NULL GROUP BY borough),
borough_cells AS (SELECT borough, explode(st_cells(land, 0.05D)) AS cell FROM boroughs),
areas AS (SELECT landmark_id, st_geom_from_wkb(geom_wkb) AS shape FROM landmarks),
simple_areas AS (SELECT * FROM areas WHERE shape IS NOT NULL AND st_is_simple(shape)),
near_areas AS (
  SELECT DISTINCT borough, landmark_id FROM (SELECT landmark_id, explode(st_cells(shape, 0.05D)) AS cell FROM simple_areas) JOIN borough_cells USING (cell)),
shared AS (
  SELECT borough, st_intersects(land, shape) AS met, coalesce(st_area(st_intersection(land, shape)), 0) AS area
  FROM near_areas JOIN simple_areas USING (landmark_id) JOIN boroughs USING (borough)),
per_landmarks AS (SELECT borough, count(*) AS landmarks, sum(area) AS landmark_area FROM shared WHERE met GROUP BY borough),
lines AS (SELECT line_id, st_geom_from_geojson(body) AS shape FROM feature_lines),
features AS (SELECT * FROM lines WHERE shape IS NOT NULL),
near_features AS (
  SELECT DISTINCT borough, line_id FROM (SELECT line_id, explode(st_cells(shape, 0.05D)) AS cell FROM features) JOIN borough_cells USING (cell)),
per_features AS (
  SELECT borough, count(*) AS features FROM near_features JOIN features USING (line_id) JOIN boroughs USING (borough) WHERE st_covers(land, shape) GROUP BY borough),
corners AS (SELECT borough, box.parts[0][0][0] AS low, box.parts[0][0][2] AS high FROM boxes)
SELECT borough, st_area(land) AS area, st_area(land) / st_area(st_convex_hull(land)) AS hull_share, low.x AS xmin, low.y AS ymin, high.x AS xmax, high.y AS ymax,
  coalesce(landmarks, 0L) AS landmarks, coalesce(landmark_area, 0D) AS landmark_area, coalesce(features, 0L) AS features
FROM boroughs JOIN corners USING (borough) LEFT JOIN per_landmarks USING (borough) LEFT JOIN per_features USING (borough)
"""


def sql_borough_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borough: size, compactness and box of its land, landmarks that meet it and map features wholly on it.

    The report is one SQL text over the raw tables. It runs in a session of its own, so the functions
    and views it needs are gone afterwards; the stored result is returned.
    """
    own = spark.newSession()
    for name in ("taxi_zones", "landmarks", "feature_lines"):
        read_table(own, data_dir, name).createOrReplaceTempView(name)
    register_geometry_functions(own)
    stored = fresh_dir(spark, "borough-report")
    write_parquet(own.sql(BOROUGH_REPORT), stored)
    drop_geometry_functions(own)
    return spark.read.parquet(stored)
