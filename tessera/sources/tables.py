"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema avoids schema inference on large folders and
lets Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.session import ship_package

_TAG = T.ArrayType(T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.StringType())]))


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "pickups": _schema(
        ("trip_id", T.LongType()), ("cab_id", T.LongType()),
        ("pickup_ts", T.TimestampType()), ("dropoff_ts", T.TimestampType()),
        ("pickup_lon", T.DoubleType()), ("pickup_lat", T.DoubleType()),
        ("dropoff_lon", T.DoubleType()), ("dropoff_lat", T.DoubleType()),
        ("passengers", T.IntegerType()), ("fare", T.DoubleType()),
        ("payment", T.StringType()), ("ingested_at", T.TimestampType()),
    ),
    "taxi_zones": _schema(
        ("zone_id", T.LongType()), ("borough", T.StringType()), ("zone_name", T.StringType()),
        ("service_zone", T.StringType()), ("wkt", T.StringType()),
    ),
    "landmarks": _schema(
        ("landmark_id", T.LongType()), ("category", T.StringType()), ("name", T.StringType()),
        ("geom_wkb", T.StringType()),
    ),
    "street_edges": _schema(
        ("edge_id", T.LongType()), ("street_name", T.StringType()), ("road_class", T.StringType()),
        ("wkt", T.StringType()),
    ),
    "osm_nodes": _schema(
        ("node_id", T.LongType()), ("lat", T.DoubleType()), ("lon", T.DoubleType()),
        ("version", T.IntegerType()), ("changed_at", T.TimestampType()), ("tags", _TAG),
    ),
    "osm_ways": _schema(("way_id", T.LongType()), ("node_refs", T.ArrayType(T.LongType())), ("tags", _TAG)),
    "osm_relations": _schema(
        ("relation_id", T.LongType()),
        ("members", T.ArrayType(T.StructType([
            T.StructField("type", T.StringType()), T.StructField("ref", T.LongType()),
            T.StructField("role", T.StringType())]))),
        ("tags", _TAG),
    ),
    "raster_tiles": _schema(
        ("granule_id", T.LongType()), ("tile_id", T.LongType()), ("h", T.IntegerType()),
        ("v", T.IntegerType()), ("day", T.DateType()), ("resolution", T.IntegerType()),
        ("fill", T.IntegerType()), ("ingested_at", T.TimestampType()),
        ("values", T.ArrayType(T.IntegerType())),
    ),
    "water_masks": _schema(
        ("tile_id", T.LongType()), ("h", T.IntegerType()), ("v", T.IntegerType()),
        ("resolution", T.IntegerType()), ("is_water", T.ArrayType(T.BooleanType())),
    ),
    "plan_blocks": _schema(("block_id", T.LongType()), ("plan_id", T.LongType()), ("wkt", T.StringType())),
    "landmark_outlines": _schema(("outline_id", T.LongType()), ("category", T.StringType()), ("geom_wkb", T.StringType())),
    "feature_lines": _schema(
        ("line_id", T.LongType()), ("feed", T.StringType()), ("received_at", T.TimestampType()),
        ("body", T.StringType()),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    ship_package(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
