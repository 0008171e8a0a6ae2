"""Geometry functions callable from SQL.

``register_sql_functions`` installs temporary SQL functions whose bodies are
plain Spark SQL (so they run in the JVM and are inlined by the optimizer);
``drop_sql_functions`` removes them.  The full set of operations is in the
DataFrame API; these cover constructing points and boxes, reading
coordinates, box tests, planar and great-circle distance and geohash text.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

GEOMETRY_SQL_TYPE = "STRUCT<kind: STRING, parts: ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>>"

SQL_FUNCTIONS = {
    "st_point": (
        "x DOUBLE, y DOUBLE", GEOMETRY_SQL_TYPE,
        "CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN named_struct('kind', 'POINT', 'parts', "
        "array(array(array(named_struct('x', x, 'y', y))))) END"),
    "st_polygon_from_envelope": (
        "xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE", GEOMETRY_SQL_TYPE,
        "named_struct('kind', 'POLYGON', 'parts', array(array(array("
        "named_struct('x', xmin, 'y', ymin), named_struct('x', xmax, 'y', ymin), named_struct('x', xmax, 'y', ymax), "
        "named_struct('x', xmin, 'y', ymax), named_struct('x', xmin, 'y', ymin)))))"),
    "st_x": ("g " + GEOMETRY_SQL_TYPE, "DOUBLE", "try_element_at(try_element_at(try_element_at(g.parts, 1), 1), 1).x"),
    "st_y": ("g " + GEOMETRY_SQL_TYPE, "DOUBLE", "try_element_at(try_element_at(try_element_at(g.parts, 1), 1), 1).y"),
    "st_num_points": ("g " + GEOMETRY_SQL_TYPE, "INT", "size(flatten(flatten(g.parts)))"),
    "st_xmin": ("g " + GEOMETRY_SQL_TYPE, "DOUBLE", "array_min(transform(flatten(flatten(g.parts)), p -> p.x))"),
    "st_ymin": ("g " + GEOMETRY_SQL_TYPE, "DOUBLE", "array_min(transform(flatten(flatten(g.parts)), p -> p.y))"),
    "st_xmax": ("g " + GEOMETRY_SQL_TYPE, "DOUBLE", "array_max(transform(flatten(flatten(g.parts)), p -> p.x))"),
    "st_ymax": ("g " + GEOMETRY_SQL_TYPE, "DOUBLE", "array_max(transform(flatten(flatten(g.parts)), p -> p.y))"),
    "st_in_box": (
        "x DOUBLE, y DOUBLE, xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE", "BOOLEAN",
        "x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax"),
    "st_distance_xy": ("x1 DOUBLE, y1 DOUBLE, x2 DOUBLE, y2 DOUBLE", "DOUBLE", "hypot(x2 - x1, y2 - y1)"),
    "st_haversine_m": (
        "lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE", "DOUBLE",
        "2 * 6371008.8 * asin(least(1.0, sqrt(pow(sin(radians(lat2 - lat1) / 2), 2) + "
        "cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2))))"),
    "st_geohash": (
        "lon DOUBLE, lat DOUBLE, chars INT", "STRING",
        "array_join(transform(sequence(1, chars), c -> substr('0123456789bcdefghjkmnpqrstuvwxyz', "
        "CAST(shiftright(aggregate(sequence(0, 5 * chars - 1), named_struct('x0', -180D, 'x1', 180D, 'y0', -90D, "
        "'y1', 90D, 'h', 0L), (a, i) -> CASE WHEN i % 2 = 0 THEN CASE WHEN lon >= (a.x0 + a.x1) / 2 "
        "THEN named_struct('x0', (a.x0 + a.x1) / 2, 'x1', a.x1, 'y0', a.y0, 'y1', a.y1, 'h', a.h * 2 + 1) "
        "ELSE named_struct('x0', a.x0, 'x1', (a.x0 + a.x1) / 2, 'y0', a.y0, 'y1', a.y1, 'h', a.h * 2) END "
        "ELSE CASE WHEN lat >= (a.y0 + a.y1) / 2 "
        "THEN named_struct('x0', a.x0, 'x1', a.x1, 'y0', (a.y0 + a.y1) / 2, 'y1', a.y1, 'h', a.h * 2 + 1) "
        "ELSE named_struct('x0', a.x0, 'x1', a.x1, 'y0', a.y0, 'y1', (a.y0 + a.y1) / 2, 'h', a.h * 2) END END, "
        "a -> a.h), 5 * (chars - c)) & 31 AS INT) + 1, 1)), '')"),
}


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Create the temporary SQL functions in this session; returns their names."""
    for name, (args, ret, body) in SQL_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) RETURNS {ret} RETURN {body}")
    return list(SQL_FUNCTIONS)


def drop_sql_functions(spark: SparkSession) -> None:
    for name in SQL_FUNCTIONS:
        spark.sql(f"DROP TEMPORARY FUNCTION IF EXISTS {name}")
